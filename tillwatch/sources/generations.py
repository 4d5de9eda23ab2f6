"""Generations: plain Parquet folders that supersede some of a table's earlier folders.

A generation is immutable and is published with a single rename. Its metadata lists the source
folders it replaces. A cutoff timestamp would not be enough, because a slow writer may publish an
older append after the generation has started.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from tillwatch.functions.time import ensure_timezone
from tillwatch.sources.files import HadoopFileSystem

GENERATIONS_DIR = "_generations"
APPEND_PREFIX = "batch="


@dataclass(frozen=True)
class Generation:
    """Generation metadata. ``name`` and ``sources`` are relative to the table path."""

    name: str
    sources: Sequence[str]
    written_at: datetime


def list_generations(files: HadoopFileSystem, table: str) -> list[Generation]:
    """Return the table's generations, oldest first."""
    generations = []
    for folder in files.matching(f"{table}/{GENERATIONS_DIR}/generation=*"):
        metadata = files.read_notes(folder)
        name = f"{GENERATIONS_DIR}/{folder.rpartition('/')[2]}"
        generations.append(
            Generation(
                name, metadata["sources"], datetime.fromisoformat(metadata["at"])
            )
        )
    return generations


def get_replaced_sources(known: Iterable[Generation]) -> set[str]:
    return {source for generation in known for source in generation.sources}


def get_active_generations(known: Sequence[Generation]) -> list[str]:
    """Return the names of the generations that have not been superseded."""
    replaced = get_replaced_sources(known)
    return [generation.name for generation in known if generation.name not in replaced]


def add_generation(
    files: HadoopFileSystem,
    table: str,
    staging: str,
    known: Sequence[Generation],
    sources: Iterable[str],
    now: datetime,
) -> None:
    """Publish ``staging`` as the next generation after ``known``; fail on a write conflict."""
    sources = set(sources)
    # Inherit the sources of replaced generations so they stay superseded after cleanup.
    sources |= get_replaced_sources(
        generation for generation in known if generation.name in sources
    )
    files.write_notes(
        staging, {"sources": sorted(sources), "at": ensure_timezone(now).isoformat()}
    )
    next_number = int(known[-1].name.rpartition("=")[2]) + 1 if known else 0
    files.move(staging, f"{table}/{GENERATIONS_DIR}/generation={next_number:09d}")


def list_append_paths(files: HadoopFileSystem, folder: str) -> Iterator[str]:
    """Yield relative paths of ``batch=`` folders and externally written files in all partitions."""
    for path in files.matching(f"{folder}/[^_.]*"):
        name = path.rpartition("/")[2]
        if "=" in name and not name.startswith(APPEND_PREFIX):
            yield from (
                f"{name}/{subpath}" for subpath in list_append_paths(files, path)
            )
        else:
            yield name
