"""The nightly pipeline: ingest source text files, then publish statistics and search documents."""

from __future__ import annotations

from collections.abc import Mapping

from reeltally.plans.documents import write_documents
from reeltally.plans.load import OnBadLine, write_load
from reeltally.plans.statistics import write_statistics
from reeltally.sources.site import Site
from reeltally.sources.store import Store

STAGES = ("load", "statistics", "documents")


def full_refresh(
    store: Store,
    paths: Mapping[str, str],
    run_id: str,
    on_bad_line: OnBadLine = OnBadLine.SKIP_LINE,
    until: str = STAGES[-1],
) -> list[str]:
    """Run the stages up to and including ``until`` that ``run_id`` has not completed yet, and return their names.

    Each stage commits its tables atomically with a completion marker. An interrupted or crashed run therefore
    resumes at the first incomplete stage when it is restarted with the same id.
    """
    stages = {
        "load": lambda commit: write_load(commit, paths, on_bad_line),
        "statistics": lambda commit: write_statistics(commit, Site(store)),
        "documents": lambda commit: write_documents(
            commit, Site(store).movies, Site(store).tags
        ),
    }
    selected_stages = STAGES[: STAGES.index(until) + 1]
    return [
        name
        for name in selected_stages
        if store.commit_once(f"refresh/{run_id}", name, stages[name])
    ]
