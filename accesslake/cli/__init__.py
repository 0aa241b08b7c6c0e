"""The CLI. `commands` registers the jobs, and `inputs` and `options` supply their arguments."""

from accesslake.cli.app import build_parser, main, run

__all__ = ["build_parser", "main", "run"]
