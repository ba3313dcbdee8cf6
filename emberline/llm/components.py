"""Connected components of links between documents or vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.operators import components as graph
from emberline.session import new_work_dir


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (``a``, ``b``: long) by the smallest node they reach; passes
    are written to the shared work folder."""
    return graph.components(edges, new_work_dir(edges.sparkSession, "llm"))
