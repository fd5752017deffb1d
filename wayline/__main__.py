"""Entry point for ``python -m wayline`` and for spark-submit."""

from wayline.cli import main

if __name__ == "__main__":
    main()
