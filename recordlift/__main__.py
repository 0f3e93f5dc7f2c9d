import sys

from recordlift.cli import main

sys.exit(main())
