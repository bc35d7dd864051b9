"""The command line: ``python -m tillworks.llm QUERY DATA_DIR [options]``."""

from tillworks.catalog import discover_queries
from tillworks.cli import main

if __name__ == "__main__":
    main(queries=discover_queries(["llm.queries"]), program="tillworks.llm")
