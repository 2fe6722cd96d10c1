"""Run a corpus query from the command line: python -m plotworth.llm QUERY FOLDER [--save PATH]."""

from plotworth.__main__ import main
from plotworth.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
