"""Entry point for ``python -m hourahead``."""

from hourahead.cli import main

if __name__ == "__main__":
    main()
