"""End-to-end migrations: job specs and their execution from source to target."""
