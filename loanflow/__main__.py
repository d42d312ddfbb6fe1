"""Entry point for ``python -m loanflow``; can also be passed to ``spark-submit``."""

from loanflow.cli import main

if __name__ == "__main__":
    main()
