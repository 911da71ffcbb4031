"""Exact ROC AUC and average precision for a few large groups, such as the folds of a grid search.

Each task sorts and counts its scores, which are then shuffled once, as arrays, into score ranges
(slices) of roughly equal size. Every segment of a slice includes the count of higher scores in its
sorted run, so slices can be processed independently.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.fields import LABEL_COL
from loanloom.operators.partials import PACKED_SCHEMA, pack, reduce_partitions, unpack
from loanloom.runtime import cached, create_small_table

SCORES_PER_SLICE = 200_000
_ROWS_PER_CHUNK = 500_000
_TOTALS_SCHEMA = "tn bigint, fp bigint, fn bigint, tp bigint, roc_auc double, average_precision double"
_SEGMENTS_SCHEMA = "packed binary, group_no bigint, slice_no bigint"
_SLICE_SUMS_SCHEMA = (
    "group_no bigint, good double, bad double, outranked double, precision double"
)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one run per chunk and group: its key, confusion counts, and each label's distinct scores with counts."""
    for table in _chunk_batches(batches):
        group_cols = table.column_names[:-2]
        grouped = table.group_by(group_cols, use_threads=False).aggregate(
            [("_cell", "list"), ("_score", "list")]
        )
        for *key, outcome_list, score_list in zip(
            *grouped.select([*group_cols, "_cell_list", "_score_list"]).columns
        ):
            (
                outcomes,
                scores,
            ) = outcome_list.values.to_numpy(), score_list.values.to_numpy(
                zero_copy_only=False
            )
            score_counts = [
                np.unique(scores[mask & ~np.isnan(scores)], return_counts=True)
                for mask in (outcomes < 2, outcomes >= 2)
            ]
            by_label = [
                (distinct, counts.astype(np.int32)) for distinct, counts in score_counts
            ]
            yield pack(
                (
                    tuple(scalar.as_py() for scalar in key),
                    np.bincount(outcomes, minlength=4),
                    by_label,
                )
            )


def _summarise_runs(
    batches: Iterator[pa.RecordBatch], slice_size: int
) -> Iterator[dict]:
    """Yield confusion counts and slice boundaries by group, sampling about one in `slice_size` scores as a boundary."""
    for key, confusion_counts, by_label in unpack(batches):
        scores = np.concatenate([distinct for distinct, _ in by_label])
        random_values = np.random.default_rng(scores.view(np.uint64).sum()).random(
            len(scores)
        )
        yield {
            key: [
                confusion_counts,
                dict.fromkeys(scores[random_values * slice_size < 1].tolist(), 1),
            ]
        }


def _split_runs(
    batches: Iterator[pa.RecordBatch], slicings: dict[tuple, tuple[int, list]]
) -> Iterator[pa.RecordBatch]:
    """Yield a `_SEGMENTS_SCHEMA` row per run and slice: each label's scores, counts and number of higher scores."""

    def split_at_boundaries(
        scores: np.ndarray, counts: np.ndarray, boundaries: list[float]
    ) -> Iterator[tuple]:
        ends = scores.searchsorted(boundaries)
        cumulative = np.append(0, counts.cumsum())
        return zip(
            np.split(scores, ends),
            np.split(counts, ends),
            [*(cumulative[-1] - cumulative[ends]).tolist(), 0],
        )

    for key, _, by_label in unpack(batches):
        group_no, boundaries = slicings[key]
        packed = pa.concat_arrays(
            [
                pack(segment)[0]
                for segment in zip(
                    *(split_at_boundaries(*run, boundaries) for run in by_label)
                )
            ]
        )
        slice_ids = np.arange(len(packed))
        yield pa.record_batch(
            {
                "packed": packed,
                "group_no": np.full_like(slice_ids, group_no),
                "slice_no": slice_ids,
            }
        )


def _compute_slice_sums(pieces: pa.Table) -> pa.Table:
    """Compute the `_SLICE_SUMS_SCHEMA` row for one slice.

    `outranked` and `precision` are sums over bad cases of, respectively, the number of good cases
    with a higher score (ties count as half) and the precision at that score.
    """

    def merge_segments(
        segments: Sequence[tuple],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores, counts, counts_above = zip(*segments)
        scores = np.concatenate(scores)
        counts = np.concatenate(counts).astype(float)
        order = scores.argsort(kind="stable")
        return (
            scores[order],
            counts[order],
            sum(counts_above) + counts.sum() - np.append(0, counts[order].cumsum()),
        )

    (good_scores, good_counts, good_tail_counts), (
        bad_scores,
        bad_counts,
        bad_tail_counts,
    ) = map(merge_segments, zip(*unpack(pieces.to_batches())))
    good_at_or_above, good_above = (
        good_tail_counts[good_scores.searchsorted(bad_scores, side)]
        for side in ("left", "right")
    )
    bad_at_or_above = bad_tail_counts[bad_scores.searchsorted(bad_scores)]
    terms_by_column = {
        "good": good_counts,
        "bad": bad_counts,
        "outranked": bad_counts * (good_at_or_above + good_above) / 2,
        "precision": bad_counts
        * (bad_at_or_above / (bad_at_or_above + good_at_or_above)),
    }
    return pa.table(
        {"group_no": pieces["group_no"][:1]}
        | {name: [terms.sum()] for name, terms in terms_by_column.items()}
    )


def ranking_totals(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `_TOTALS_SCHEMA` metrics per group from binary `target_bad` and `prediction` and a nullable `score`."""
    outcomes_df = scored.selectExpr(
        *groups,
        f"int(2 * {LABEL_COL} + prediction) AS _cell",
        "double(score) AS _score",
    )
    with cached(outcomes_df.mapInArrow(_build_sorted_runs, PACKED_SCHEMA)) as runs_df:
        summaries = (
            reduce_partitions(
                runs_df, partial(_summarise_runs, slice_size=SCORES_PER_SLICE)
            )
            or {}
        )
        slicings = {
            key: (group_no, sorted(boundaries))
            for group_no, (key, (_, boundaries)) in enumerate(summaries.items())
        }
        slices = runs_df.mapInArrow(
            partial(_split_runs, slicings=slicings), _SEGMENTS_SCHEMA
        ).groupBy("group_no", "slice_no")
        sums_by_group = defaultdict(list)
        for group_no, *sums in slices.applyInArrow(
            _compute_slice_sums, _SLICE_SUMS_SCHEMA
        ).collect():
            sums_by_group[group_no].append(sums)
    rows = []
    for group_no, (key, (confusion_counts, _)) in enumerate(summaries.items()):
        n_good, n_bad, discordant_pairs, precision_sum = map(
            math.fsum, zip(*sums_by_group[group_no])
        )
        metrics = (
            (
                (n_bad * n_good - discordant_pairs) / n_bad / n_good,
                precision_sum / n_bad,
            )
            if n_good and n_bad
            else (None, None)
        )
        rows.append((*key, *confusion_counts.tolist(), *metrics))
    return create_small_table(
        scored.sparkSession,
        rows,
        StructType(
            [*outcomes_df.schema.fields[:-2], *StructType.fromDDL(_TOTALS_SCHEMA)]
        ),
    )
