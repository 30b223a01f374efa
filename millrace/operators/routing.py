"""Filter and label events by type in a single pass, regardless of the number of types."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays, when

OTHER_ROUTE = "other"


def route_event_types(events: DataFrame, event_types: str) -> DataFrame:
    """Emit each event once per entry in the comma-separated ``event_types`` that equals its ``eventtype``.

    Entries are not trimmed or deduplicated, matching is case-sensitive, and a null type never matches. The added
    ``entry_index`` column is the entry's position in the list.
    """
    indices_by_type = defaultdict(list)
    for index, event_type in enumerate(event_types.split(",")):
        indices_by_type[event_type].append(index)
    lookup = map_from_arrays(
        lit(list(indices_by_type)), lit(list(indices_by_type.values()))
    )
    matched_df = events.filter(col("eventtype").isin(*indices_by_type))
    return matched_df.withColumn("entry_index", explode(lookup[col("eventtype")]))


def route_column(routes: Sequence[str]) -> Column:
    """Return the event type if it is in ``routes``, else 'other', to bound the number of output directories."""
    return when(col("eventtype").isin(list(routes)), col("eventtype")).otherwise(
        OTHER_ROUTE
    )
