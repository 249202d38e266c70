"""Entry point for ``python -m hingeline`` and ``spark-submit``."""

from hingeline.cli import main

if __name__ == "__main__":
    main()
