"""Match rows against a table of ``LIKE`` patterns using an equi-join."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import ColumnOrName
from fleetlens.functions.patterns import (
    matches_like_pattern,
    compile_like_pattern,
    required_tokens,
    tokenize_paths,
)
from fleetlens.operators.joins import Lookup, join_lookups, fits_broadcast
from fleetlens.storage.scratch import materialize


class PatternIndex:
    """An inverted index of patterns, each keyed by a token that any matching text must contain.

    A row is compared only with the patterns indexed under its own tokens. Each pattern is indexed under the
    token it shares with the fewest other patterns. A pattern with no complete token, such as ``%``, is
    indexed under the empty token, which every row has. Matching is case-insensitive.
    """

    def __init__(
        self,
        patterns: DataFrame,
        fields: Mapping[str, Column],
        precedence: Sequence[ColumnOrName],
    ):
        """``fields`` maps each pattern column to the text expression it is matched against.

        ``precedence`` sorts the patterns, highest priority first, and must not produce ties.
        """
        self._fields = dict(fields)
        self._columns = patterns.columns
        if fits_broadcast(patterns):
            # A small pattern table is faster to index in a single task than with three shuffles.
            patterns = patterns.coalesce(1)
        normalized = {name: _fold_case(name) for name in fields}
        rarest_token = F.expr(
            "min_by(_word, struct(_word = '', _sharers, -length(_word), _word)) AS _word"
        )
        self._entries = materialize(
            patterns.withColumn(
                "_word", F.explode(required_tokens(*normalized.values()))
            )
            .withColumn("_sharers", F.count("*").over(Window.partitionBy("_word")))
            .groupBy(*patterns.columns)
            .agg(rarest_token)
            .orderBy(*precedence)
            .withColumn("precedence", F.monotonically_increasing_id())
            .withColumns(
                {
                    f"_{name}": compile_like_pattern(pattern)
                    for name, pattern in normalized.items()
                }
            )
        )

    def matches(self, df: DataFrame, condition: Column) -> DataFrame:
        """Return every matching (row, pattern) pair that satisfies ``condition``, with its ``precedence``."""
        candidates = self._compare(df, condition, "inner")
        return candidates.filter("_matches").select(
            *df.columns, *self._columns, "precedence"
        )

    def best_match(
        self, df: DataFrame, condition: Column, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per ``key`` with the columns of its highest-priority match, or nulls if there is none.

        The key defaults to all columns. Only the key is shuffled, so pass an ID column when one is available.
        """
        best_matches = (
            self._compare(df, condition, "left")
            .filter("_word = '' OR _matches")
            .groupBy(*(key or df.columns))
            .agg(F.expr("min(if(_matches, precedence, NULL)) AS precedence"))
        )
        pattern_lookup = Lookup(
            self._entries.select("precedence", *self._columns), "precedence"
        )
        return join_lookups(best_matches, pattern_lookup).drop("precedence")

    def _compare(self, df: DataFrame, condition: Column, how: str) -> DataFrame:
        text_cols = {
            f"_{name}_text": _fold_case(text) for name, text in self._fields.items()
        }
        tokenized = df.withColumns(text_cols).withColumn(
            "_word", F.explode(tokenize_paths(*map(F.col, text_cols)))
        )
        is_match = reduce(
            and_,
            (
                matches_like_pattern(F.col(f"_{name}_text"), F.col(f"_{name}"))
                for name in self._fields
            ),
        )
        return join_lookups(
            tokenized, Lookup(self._entries, "_word"), how=how
        ).withColumn("_matches", is_match & condition)


def _fold_case(text: ColumnOrName) -> Column:
    """Lowercase text and normalize the Greek final sigma.

    ``lower`` chooses the sigma form from the characters that follow, which a wildcard hides.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))
