"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is one SELECT over the raw inputs (athlete_events, noc_regions,
host_cities) or over the curation stages, which `statement` prepends as
common table expressions. Tests run these in DuckDB and compare the rows
with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Curation stages in dependency order; each may read the ones before it.
STAGES = [
    "typed_entries",
    "host_dimension",
    "enriched_entries",
    "curated_entries",
    "deduplicated_entries",
    "clean_entries",
    "curated_clean_entries",
]


def text(name: str) -> str:
    """The SELECT stored for name, without its stage definitions."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip().rstrip(";")


def names() -> list[str]:
    """Every query with reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """A self-contained statement: the stage CTEs, then the query's SELECT."""
    stages = STAGES[: STAGES.index(name)] if name in STAGES else STAGES
    ctes = ",\n".join(f"{stage} AS (\n{text(stage)}\n)" for stage in stages)
    if not ctes:
        return text(name)
    return f"WITH {ctes}\n{text(name)}"
