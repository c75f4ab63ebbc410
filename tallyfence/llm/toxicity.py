"""Score documents for toxicity with a weighted lexicon. No shuffle is required.

Define a :class:`~tallyfence.llm.lexicon.Lexicon` manually, or train one on labeled data with
:func:`~tallyfence.llm.lexicon_training.learn_lexicon`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyfence.llm.lexicon import Lexicon, Matcher

THRESHOLD = 0.5


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on ``text``.

    Null and empty texts score the same as any text with no matches, and texts are never
    truncated. Duplicate rows each produce an output row, null IDs are preserved, empty input gives
    an empty result, and other columns are ignored.
    """
    return docs.select("doc_id", _score(lexicon).alias("score"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(lexicon) < threshold)


def _score(lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py() or "") for text in texts], pa.float64()
            )

    return score("text")
