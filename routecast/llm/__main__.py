"""Entry point for ``python -m routecast.llm``."""

from routecast.llm.cli import main

if __name__ == "__main__":
    main()
