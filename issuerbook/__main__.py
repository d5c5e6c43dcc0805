"""Entry point for `python -m issuerbook`."""

from issuerbook.cli import main

main()
