"""Command-line entry point for the corpus operators."""

from larder.llm.cli import main

if __name__ == "__main__":
    main()
