"""CLI for the corpus operators: ``python -m gigsheet.llm <query> --input <folder>``."""

from collections.abc import Sequence

from gigsheet import cli
from gigsheet.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query."""
    cli.main(argv, cli.get_module_commands(queries))


if __name__ == "__main__":
    main()
