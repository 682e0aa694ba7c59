"""Configuration for the monthly refresh."""

import tomllib
from dataclasses import dataclass
from pathlib import Path

from waitmart.sources.landing import CsvDialect


@dataclass(frozen=True)
class Settings:
    """Paths and CSV dialect for the refresh. Findings and reports are written to ``output``."""

    raw_folder: str
    lookup_file: str
    warehouse: str
    output: str
    dialect: CsvDialect = CsvDialect()

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Read a TOML file with a ``[paths]`` table and an optional ``[csv]`` table."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(**config["paths"], dialect=CsvDialect(**config.get("csv", {})))
