"""CLI entry point for ``python -m voicetally``."""

from voicetally.cli import main

main()
