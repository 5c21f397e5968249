"""Run a job from the command line: `python -m windrow --help`."""

from windrow.cli import main

if __name__ == "__main__":
    main()
