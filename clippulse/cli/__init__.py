"""Command-line interface: one subcommand per job, with folders and settings as options."""
