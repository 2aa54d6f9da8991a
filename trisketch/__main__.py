"""Entry point for ``python -m trisketch`` and ``spark-submit trisketch/__main__.py``."""

from trisketch.cli import main

if __name__ == "__main__":
    main()
