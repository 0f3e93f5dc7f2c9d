"""Sequential, pure-Python reference implementations of every built-in job. They share no code with the library."""
