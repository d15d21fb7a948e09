"""Entry point for ``python -m venuepulse`` and ``spark-submit``."""

from venuepulse.cli import main

if __name__ == "__main__":
    main()
