"""Entry point for ``python -m sitedelta`` and for ``spark-submit``."""

from sitedelta.cli import main

if __name__ == "__main__":
    main()
