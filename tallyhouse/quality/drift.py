"""Detect schema drift by finding document paths that a feed does not declare.

Staging reads only declared paths, so a new or misspelled tag or key would go unnoticed. Spark's
parsers require a schema, so paths are counted with Python parsers instead. The counters are nested
functions so that they are pickled by value and run on executors without this package installed.
"""

import json
from collections import Counter
from collections.abc import Callable
from itertools import accumulate
from xml.parsers import expat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, udf

from tallyhouse.sources.feeds import HEADER_COLUMNS, ITEM_COLUMNS, DocumentFeed

PathCounter = Callable[[str], Counter]


def profile_element_paths(documents: DataFrame, feed: DocumentFeed) -> DataFrame:
    """Return each path's counts, first load time and whether the feed declares it.

    Only the feed's parseable files are included. A path joins XML element names or JSON keys,
    starting at the root. Arrays do not add a path segment.
    """
    path_counts = documents.where(feed.takes_file()).select(
        "loaded_at", explode_outer(_count_paths(feed)).alias("element_path", "count")
    )
    return (
        path_counts.groupBy("element_path")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .where(col("occurrences") > 0)
        .withColumn(
            "is_known", col("element_path").isin(sorted(get_declared_paths(feed)))
        )
    )


def get_declared_paths(feed: DocumentFeed) -> set[str]:
    """Return the paths that staging reads, from the document root, including their ancestors."""
    paths = [
        feed.client_label,
        feed.batch_time,
        *(f"{feed.transactions}/{path}" for path in feed.paths(HEADER_COLUMNS)),
        *(
            f"{feed.transactions}/{feed.items}/{path}"
            for path in feed.paths(ITEM_COLUMNS)
        ),
    ]
    root = [feed.root] if feed.root else []
    return {
        prefix
        for path in paths
        for prefix in accumulate(root + path.split("/"), "{}/{}".format)
    }


def _count_paths(feed: DocumentFeed) -> Column:
    """Return a map of document paths to counts, or null if the text cannot be parsed."""
    count_paths = (
        _make_xml_path_counter() if feed.format == "xml" else _make_json_path_counter()
    )

    # Disable Arrow so workers stream a few documents at a time instead of batches of thousands.
    @udf(returnType="map<string, bigint>", useArrow=False)
    def try_count_paths(text: str | None) -> dict[str, int] | None:
        try:
            return dict(count_paths(text or ""))
        except (expat.ExpatError, ValueError, RecursionError):
            return None

    return try_count_paths(feed.text_column)


def _make_xml_path_counter() -> PathCounter:
    def count_paths(text: str) -> Counter:
        counts, path_stack = Counter(), []

        def start_element(name: str, _attributes: dict) -> None:
            path_stack.append(f"{path_stack[-1]}/{name}" if path_stack else name)
            counts[path_stack[-1]] += 1

        parser = expat.ParserCreate()
        parser.StartElementHandler = start_element
        parser.EndElementHandler = lambda _name: path_stack.pop()
        parser.Parse(text, True)
        return counts

    return count_paths


def _make_json_path_counter() -> PathCounter:
    def iter_paths(value: object, prefix: str):
        if isinstance(value, list):
            for element in value:
                yield from iter_paths(element, prefix)
        elif isinstance(value, dict):
            for key, child in value.items():
                yield prefix + key
                yield from iter_paths(child, f"{prefix}{key}/")

    def count_paths(text: str) -> Counter:
        # parse_constant=int deliberately raises on NaN and Infinity, which are not valid JSON.
        document = json.loads(text, parse_constant=int)
        paths = iter_paths(document, "") if isinstance(document, dict) else ()
        # Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode.
        return Counter(path.encode(errors="replace").decode() for path in paths)

    return count_paths
