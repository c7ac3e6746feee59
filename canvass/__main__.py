"""Entry point for ``python -m canvass``."""

from canvass.cli import main

if __name__ == "__main__":
    main()
