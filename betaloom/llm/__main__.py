import sys

from betaloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
