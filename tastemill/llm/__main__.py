"""Run ``python -m tastemill.llm --help`` to list the text jobs."""

from tastemill.cli import main
from tastemill.llm.commands import COMMANDS

if __name__ == "__main__":
    main(commands=COMMANDS)
