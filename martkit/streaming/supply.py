"""Micro-batch handlers that apply option changes, reviews and tour history rows to downstream tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from martkit.incremental.upserts import (
    KeyMatches,
    range_partition_and_sort,
    merge_aggregates,
    upsert,
)
from martkit.lifecycle.online import is_bookable
from martkit.lifecycle.tours import (
    REVIEW_ORDER,
    active_reviews,
    current_tour_stages,
    tour_stage_history,
)
from martkit.operators.frames import alias_columns, top_n_per_key, union_all
from martkit.operators.joins import filter_matched_rows
from martkit.session import checkpoint
from martkit.settings import Settings
from martkit.sources.tables import Table

# Sources that determine a tour's stage, mapped to their tour ID column.
STAGE_SOURCES = {
    "tour_history": "tour_id",
    "tour_option_bookable_history": "tour_id",
    "reviews": "activity_id",
}


def update_option_states(states: Table, changes: DataFrame, batch: int) -> None:
    """Upsert each option's latest state, breaking timestamp ties in favour of a bookable state."""
    updates = changes.select(
        "tour_option_id",
        "tour_id",
        col("binlog_timestamp").alias("state_since"),
        is_bookable().alias("is_bookable"),
        when(is_bookable(), col("binlog_timestamp")).alias("last_bookable_at"),
    )

    def merge_partials(partials: DataFrame) -> DataFrame:
        latest = F.max(struct("state_since", "is_bookable", "tour_id")).alias("latest")
        return (
            partials.groupBy("tour_option_id")
            .agg(latest, F.max("last_bookable_at").alias("last_bookable_at"))
            .select(
                "tour_option_id",
                "latest.tour_id",
                "latest.state_since",
                "latest.is_bookable",
                "last_bookable_at",
            )
        )

    merge_aggregates(states, updates, ["tour_option_id"], merge_partials, batch)


def update_activations(
    activations: Table, reviews: DataFrame, batch: int, needed: int
) -> None:
    """Update each tour's active review count and, once the count reaches `needed`, its activating review.

    Only the earliest `needed` reviews are stored, which is enough to rank a late-arriving review.
    """
    eligible_reviews = active_reviews(reviews)
    earliest_reviews = top_n_per_key(
        eligible_reviews, "tour_id", REVIEW_ORDER, needed, "position"
    )
    updates = union_all(
        [
            eligible_reviews.groupBy("tour_id").agg(count("*").alias("active_reviews")),
            earliest_reviews.select(
                "tour_id", array(struct(*REVIEW_ORDER, "review_date")).alias("earliest")
            ),
        ]
    )

    def merge_partials(partials: DataFrame) -> DataFrame:
        merged_earliest = F.slice(
            sort_array(flatten(collect_list("earliest"))), 1, needed
        )
        activation = get("earliest", needed - 1)
        return (
            partials.groupBy("tour_id")
            .agg(
                F.sum("active_reviews").alias("active_reviews"),
                merged_earliest.alias("earliest"),
            )
            .withColumns(
                {
                    "review_id": activation["review_id"],
                    "activation_date": activation["review_date"],
                }
            )
        )

    merge_aggregates(activations, updates, ["tour_id"], merge_partials, batch)


def union_tour_events(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all `STAGE_SOURCES` into one batch or streaming DataFrame with `tour_id` and one struct per source."""
    events = [
        sources[name].select(*alias_columns({"tour_id": id_col, name: struct("*")}))
        for name, id_col in STAGE_SOURCES.items()
    ]
    return union_all(events).where("tour_id IS NOT NULL")


@dataclass(frozen=True)
class LiveTourStages:
    """Recomputes the current stage of the tours affected by a micro-batch from `union_tour_events`.

    Moving an option to another tour ends a period for its previous tour. A tour is therefore also affected by any
    tour it has shared an option with, and recomputing its stage requires that tour's option rows.

    Attributes:
        journal: All events, with duplicates stored as one row and a count. The full log is retained because a
            single late row can change a tour's entire history.
        option_tours: Every (option, tour) pair seen so far.
        shared_options: The small subset of those pairs whose option has belonged to more than one tour.
    """

    stages: Table
    journal: Table
    option_tours: Table
    shared_options: Table
    settings: Settings

    def update(self, events: DataFrame, batch: int) -> None:
        if self.stages.has_load(batch):
            return
        new_events = checkpoint(
            events.groupBy(*events.columns).agg(count("*").alias("copies"))
        )
        self.journal.append(
            range_partition_and_sort(new_events, *events.columns), batch
        )

        shared_pairs = self._record_options(new_events, batch)
        affected_tours = _include_tours_sharing_options(new_events, shared_pairs)
        history = checkpoint(
            KeyMatches(
                self.journal,
                _include_tours_sharing_options(affected_tours, shared_pairs),
                ["tour_id"],
            ).rows()
        )
        tour_log, option_log, reviews = (
            _extract_source_rows(history, source) for source in STAGE_SOURCES
        )

        # Duplicate reviews count, but those beyond the activation threshold can never be the activating review.
        capped_count = least("copies", lit(self.settings.reviews_to_activate))
        reviews = reviews.withColumn("copy", explode(sequence(lit(1), capped_count)))
        current_stages = current_tour_stages(
            tour_stage_history(tour_log, option_log, reviews, self.settings)
        )
        upsert(
            self.stages,
            current_stages.join(affected_tours, "tour_id", "left_semi"),
            ["tour_id"],
            batch,
        )

    def _record_options(self, new_events: DataFrame, batch: int) -> DataFrame | None:
        """Record option-tour pairs, looking up only this batch's options. Return all shared pairs, if any, or None."""
        keys = ["tour_option_id"]
        pairs = checkpoint(
            new_events.select("tour_option_bookable_history.tour_option_id", "tour_id")
            .dropna()
            .distinct()
        )
        merge_aggregates(
            self.option_tours, pairs, keys, lambda partials: partials.distinct(), batch
        )
        stored_pairs = KeyMatches(self.option_tours, pairs, keys).rows()
        moved_options = checkpoint(
            stored_pairs.groupBy(*keys).count().where("count > 1")
        )
        if not moved_options.isEmpty():
            upsert(
                self.shared_options,
                filter_matched_rows(stored_pairs, "tour_option_id", moved_options),
                keys,
                batch,
            )
        return (
            self.shared_options.read()
            if self.shared_options.resume().exists()
            else None
        )


def _extract_source_rows(journal: DataFrame, source: str) -> DataFrame:
    return journal.where(col(source).isNotNull()).select(f"{source}.*", "copies")


def _include_tours_sharing_options(
    tours: DataFrame, shared_pairs: DataFrame | None
) -> DataFrame:
    """Return the distinct IDs of `tours` and of any tours that have shared an option with them."""
    tour_ids = tours.select("tour_id")
    if shared_pairs is None:
        return tour_ids.distinct()
    related_tours = filter_matched_rows(
        shared_pairs,
        "tour_option_id",
        filter_matched_rows(shared_pairs, "tour_id", tour_ids),
    )
    return checkpoint(tour_ids.union(related_tours.select("tour_id")).distinct())
