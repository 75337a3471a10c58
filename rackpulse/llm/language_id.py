"""Identify document languages and reject documents in languages the model was not trained on."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackpulse.llm.parameters import load_parameters, save_parameters
from rackpulse.llm.rows import pack, unpack_with_results
from rackpulse.llm.subword_model import BUCKET_BITS, SubwordHasher, SubwordModel
from rackpulse.llm.tables import prepare_for_python_udfs, read_table
from rackpulse.sources.scratch import materialize

UNDETERMINED = "und"

_SUBWORDS_PER_EXAMPLE = 512
_CALIBRATE_EVERY = 5
_RESULT_COLUMNS = ("lang_pred", "score", "rejected")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model with its language labels and rejection threshold."""

    model: SubwordModel
    languages: tuple[str, ...]
    threshold: float

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        sample_size: int = 10_000,
        min_score: float = 0.8,
        max_false_rejection_rate: float = 0.005,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on at most ``sample_size`` distinct rows of ``text`` and ``lang``.

        Sampling is hash-based and stratified equally across languages. The executors reduce each
        text to a kilobyte of subwords sampled from its full length. Every fifth text per language
        is held out for score calibration. The rejection threshold is ``min_score``, lowered if
        needed so that it rejects at most ``max_false_rejection_rate`` of the holdout set.

        Rows with no language label or no letters are ignored. If the holdout set is empty, only
        texts without letters are rejected. With no training data, every prediction is ``und`` with
        a score of 0.
        """
        sample = _sample_training_data(documents_df, sample_size, seed)
        if not len(sample):
            untrained = SubwordModel(
                np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((1, 1))
            )
            return cls(untrained, (), threshold=0.0)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        examples = np.frombuffer(b"".join(sample["subwords"].to_pylist()), np.uint16)
        examples = examples.reshape(len(sample), -1)
        index_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
        is_holdout = index_in_language % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1

        model = SubwordModel.fit(
            examples[~is_holdout], labels[~is_holdout], len(languages), seed=seed
        )
        if not is_holdout.any():
            return cls(model, tuple(languages), threshold=0.0)
        embeddings = np.array(
            [model.mean_embedding([example]) for example in examples[is_holdout]]
        )
        model = model.calibrated(embeddings, labels[is_holdout])
        scores = model.probabilities(embeddings).max(axis=1)
        max_threshold = np.quantile(scores, max_false_rejection_rate, method="lower")
        return cls(model, tuple(languages), min(min_score, float(max_threshold)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load an identifier written by :meth:`save`."""
        params = load_parameters(spark, path)
        languages = params.pop("languages")
        threshold = params.pop("threshold")
        return cls(SubwordModel(**params), tuple(languages.tolist()), threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory, so later crawls are classified consistently without labels."""
        metadata = {"languages": self.languages, "threshold": self.threshold}
        save_parameters(spark, path, **asdict(self.model), **metadata)

    def identify(self, documents_df: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score``, and ``rejected``.

        Predictions use the full ``text`` and no other column. Text that is null or has no letters
        is labelled ``und``, scores 0 and is rejected. Ties are broken alphabetically. Duplicate
        rows are preserved, empty input returns no rows, and existing result columns are replaced.
        """
        predictions_df = pack(documents_df, judgement=self._judgement(F.col("text")))
        return unpack_with_results(
            predictions_df.select("row", "judgement.*"), *_RESULT_COLUMNS
        )

    def keep_accepted(self, documents_df: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, leaving the rest unchanged."""
        return documents_df.filter(~self._judgement(F.col("text"))["rejected"])

    def _judgement(self, text: Column) -> Column:
        predict_batch = partial(
            _predict_languages, self.model, self.languages, self.threshold
        )

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = SubwordHasher()
            for texts in filter(len, batches):
                yield predict_batch(hasher, texts)

        return predict(F.make_valid_utf8(text))


def _predict_languages(
    model: SubwordModel,
    languages: tuple[str, ...],
    threshold: float,
    hasher: SubwordHasher,
    texts: pa.Array,
) -> pa.Array:
    embeddings = np.array(
        [model.mean_embedding(hasher.subwords(text.as_py())) for text in texts]
    )
    has_letters = ~np.isnan(embeddings[:, 0])
    probabilities = model.probabilities(np.nan_to_num(embeddings))
    has_prediction = has_letters & bool(languages)
    label_indices = np.where(
        has_prediction, probabilities.argmax(axis=1), len(languages)
    )
    labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
    scores = np.where(has_prediction, probabilities.max(axis=1), 0.0)
    is_rejected = ~has_letters | (scores < threshold)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores), pa.array(is_rejected)], _RESULT_COLUMNS
    )


def _sample_training_data(
    documents_df: DataFrame, sample_size: int, seed: int
) -> pa.Table:
    """Return up to ``sample_size`` rows of ``lang`` and ``subwords``, by language and then hash."""
    labelled_df = documents_df.filter("lang IS NOT NULL").select("lang", "text")
    counts_df = materialize(labelled_df.groupBy("lang").count(), "language-counts")
    quota = sample_size / max(counts_df.count(), 1)
    # The scaled hash is uniform from 0 to the language's row count, so it approximates a rank.
    approx_rank = (F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5) * F.col("count")
    sampled_df = (
        labelled_df.join(counts_df, "lang")
        .withColumn("draw", approx_rank)
        .filter(F.col("draw") <= quota)
    )

    @F.arrow_udf("binary")
    def sample_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SubwordHasher()
        for texts in batches:
            samples = (
                hasher.sample(text.as_py(), _SUBWORDS_PER_EXAMPLE, seed)
                for text in texts
            )
            yield pa.array(
                [None if x is None else x.tobytes() for x in samples], pa.binary()
            )

    subwords = sample_subwords(F.make_valid_utf8("text")).alias("subwords")
    examples_df = materialize(
        sampled_df.distinct().select("lang", "draw", subwords), "language-examples"
    )
    sample_table = examples_df.orderBy("draw", "lang").limit(sample_size).toArrow()
    return sample_table.drop_null().sort_by(
        [("lang", "ascending"), ("draw", "ascending")]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    source_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents_df = prepare_for_python_udfs(source_df).withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    identifier = LanguageIdentifier.train(documents_df.filter("NOT held_out"))
    return identifier.identify(documents_df.drop("lang")).drop("text")
