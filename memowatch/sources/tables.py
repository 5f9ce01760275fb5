"""Input tables, read from a directory with one Parquet file or dataset per table, named ``NAME.parquet``."""

from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from memowatch.errors import MemowatchError
from memowatch.models.classifiers import Classifier, LogisticModel
from memowatch.models.loading import load_classifier
from memowatch.models.onnx_models import OnnxTextModel
from memowatch.models.phrase_splitter import PhraseSplitter
from memowatch.models.sentiment import SentimentLexicon
from memowatch.models.splitter import Splitter, WordSplitter
from memowatch.models.text_models import TextModels
from memowatch.models.token_weights import TokenWeightModel
from memowatch.operators.prepare import normalize_payments, usable_deliveries
from memowatch.operators.ratings import normalize_rated_messages
from memowatch.operators.respelling import EditDistanceCorrector
from memowatch.operators.verdicts import get_latest_verdicts
from memowatch.session import ThreadSafeCachedProperty, max_bytes_per_trigger
from memowatch.sources.storage import Folder, Output

SCHEMAS = {
    "payments": """txn_id bigint, tx_description string, sender_id bigint, receiver_id bigint,
        tx_date timestamp_ntz, amount string, posted_at timestamp_ntz""",
    "upload_records": "file_name string, record_no bigint, record string",
    "case_reviews": """review_id bigint, sender_id bigint, receiver_id bigint, year_month int,
        label int, reviewed_at timestamp_ntz""",
    "rated_messages": "message_id bigint, text string, toxic_classes array<string>, emotion string, held_out boolean",
    "token_weights": "token string, class_name string, weight double",
    "valence_lexicon": "token string, kind string, valence double",
    "splitter_words": "word string, occurrences bigint",
    "model_weights": "model_name string, feature string, weight double",
    "model_leaves": """leaf_id bigint, tree_no int,
        conditions array<struct<feature: string, threshold: double, below: boolean>>, leaf_value double""",
    "text_checkpoints": """checkpoint_name string, class_names array<string>, window_tokens int,
        tokenizer string, graph binary""",
}


class _LazyProxy:
    """A proxy that calls ``factory`` on first attribute access and delegates to the result."""

    def __init__(self, factory: Callable[[], Any]):
        self._build = factory

    @ThreadSafeCachedProperty
    def _target(self) -> Any:
        return self._build()

    def __getattr__(self, name: str) -> Any:
        return getattr(self._target, name)


class Tables:
    """The input tables in one directory, and the derived views that most jobs use.

    Every job accepts an instance as its ``folder`` argument. Jobs given the same instance share
    its monthly features. The options override individual inputs.

    Args:
        payments: a DataFrame to use instead of the ``payments`` table.
        toxicity_checkpoint, emotion_checkpoint: neural models to use instead of ``token_weights``; each
            is a name in ``text_checkpoints``, or the path of an :class:`OnnxTextModel` directory.
        word_pairs: the output of a ``word_pair_counts`` run. Enables context-aware segmentation of
            concatenated words, and leaves out-of-vocabulary words unsplit.
        repair_respellings: correct obfuscated spellings such as 'w0rthl3ss' before toxicity and emotion scoring.
            The target words are the toxic tokens in ``token_weights``, regardless of which models are used.
        enriched, pair_months: the output of an earlier ``enrich_payments`` or ``relationship_months``
            run with the same directory and models, which avoids rescoring the descriptions. It is
            used as is, so payments that arrived after that run are not included.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        payments: DataFrame | None = None,
        toxicity_checkpoint: str | None = None,
        emotion_checkpoint: str | None = None,
        word_pairs: str | None = None,
        repair_respellings: bool = False,
        enriched: str | None = None,
        pair_months: str | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._payments = payments
        self.checkpoints = {
            "toxicity": toxicity_checkpoint,
            "emotion": emotion_checkpoint,
        }
        self.word_pairs = word_pairs
        self.enriched = enriched
        self.pair_months = pair_months
        self.repair_respellings = bool(repair_respellings)
        self._remembered = {}

    @classmethod
    def at(
        cls, spark: SparkSession, folder: "Source", **options: str | None
    ) -> "Tables":
        """Resolve a path or an existing instance to ``Tables``, applying any ``options`` that are set."""
        options = {name: value for name, value in options.items() if value}
        if not isinstance(folder, Tables):
            return cls(spark, folder, **options)
        return (
            cls(spark, folder.folder, **folder._options() | options)
            if options
            else folder
        )

    def repairing(self, repair_respellings: bool) -> "Tables":
        """Return these tables with spelling correction on or off. Precomputed results are not reused if it changes."""
        if repair_respellings == self.repair_respellings:
            return self
        overrides = {
            "repair_respellings": repair_respellings,
            "enriched": None,
            "pair_months": None,
        }
        return Tables(self.spark, self.folder, **self._options() | overrides)

    def read(self, name: str) -> DataFrame:
        """Read a table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming file source.

        Payments are rate-limited per trigger, so a restart during a backlog reprocesses only the last micro-batch.
        Uploads are not, because all records of an upload must be in the same micro-batch.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if name == "payments":
            reader = reader.option(
                "maxBytesPerTrigger", max_bytes_per_trigger(self.spark)
            )
        # Spark can only stream a single file through a glob pattern, so use one that matches just that file.
        is_file = Folder(self.spark, self.folder).has(f"{name}.parquet")
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}" if is_file else self._path(name)
        )

    def remembered(self, name: str, factory: Callable[[], Any]) -> Any:
        """Return the result of ``factory``, cached under ``name`` for all jobs and threads sharing this instance."""
        return self._remembered.setdefault(name, _LazyProxy(factory))._target

    @ThreadSafeCachedProperty
    def payments(self) -> DataFrame:
        """The raw payments feed, read with the source's schema so a missing column is reported, not read as nulls."""
        if self._payments is not None:
            return normalize_payments(self._payments)
        return normalize_payments(self.spark.read.parquet(self._path("payments")))

    @ThreadSafeCachedProperty
    def deliveries(self) -> DataFrame:
        return usable_deliveries(self.payments)

    @ThreadSafeCachedProperty
    def text_models(self) -> TextModels:
        """The text models. Checkpoints are loaded eagerly; the other models read their tables lazily on first use."""
        linear_model = _LazyProxy(lambda: TokenWeightModel(self.read("token_weights")))
        splitter = _LazyProxy(self._splitter)
        sentiment = _LazyProxy(lambda: SentimentLexicon(self.read("valence_lexicon")))
        scorers = {
            task: self._checkpoint(name) if name else linear_model
            for task, name in self.checkpoints.items()
        }
        corrector = _LazyProxy(
            lambda: EditDistanceCorrector(
                self.read("splitter_words"), self.read("token_weights")
            )
        )
        optional_models = {"repairer": corrector} if self.repair_respellings else {}
        return TextModels(splitter, sentiment=sentiment, **scorers, **optional_models)

    @ThreadSafeCachedProperty
    def origin(self) -> dict[str, str]:
        """Lineage metadata to store with a result: the source directory and the text model digests."""
        uses_weights = self.repair_respellings or not all(self.checkpoints.values())
        table_names = [
            "splitter_words",
            "valence_lexicon",
            *(["token_weights"] if uses_weights else []),
        ]
        model_dfs = [
            *map(self.read, table_names),
            *([Output(self.spark, self.word_pairs).read()] if self.word_pairs else []),
        ]
        hashes_df = reduce(
            DataFrame.union, (df.selectExpr("xxhash64(*) AS hash") for df in model_dfs)
        )
        checkpoint_digests = [
            f"{task} {getattr(self.text_models, task).digest}"
            for task, name in self.checkpoints.items()
            if name
        ]
        digests = [
            f"tables {hashes_df.selectExpr('hex(bit_xor(hash))').first()[0]}",
            *checkpoint_digests,
        ]
        digests += ["respellings repaired"] if self.repair_respellings else []
        return {
            "folder": Folder(self.spark, self.folder).uri,
            "text models": ", ".join(digests),
        }

    def require_origin(self, output: Output) -> None:
        """Raise ``MemowatchError`` if the lineage of ``output`` does not match these tables."""
        lineage = output.details().get("origin", {})
        for key, expected in self.origin.items():
            if lineage.get(key) != expected:
                raise MemowatchError(
                    f"{output.path} was made with the {key} {lineage.get(key)}, not {expected}"
                )

    @ThreadSafeCachedProperty
    def verdicts(self) -> DataFrame:
        return get_latest_verdicts(self.read("case_reviews"))

    @ThreadSafeCachedProperty
    def messages(self) -> DataFrame:
        return normalize_rated_messages(self.read("rated_messages"))

    def classifier(self, model: Classifier | str) -> Classifier:
        """Resolve ``model`` from a classifier instance, a path, or a logistic model name in ``model_weights``."""
        if not isinstance(model, str):
            return model
        if _is_path(model):
            return load_classifier(self.spark, model)
        return self.remembered(
            f"model {model}",
            lambda: LogisticModel.from_table(self.read("model_weights"), model),
        )

    def _options(self) -> dict[str, Any]:
        options = {
            f"{task}_checkpoint": name for task, name in self.checkpoints.items()
        }
        attribute_names = [
            "word_pairs",
            "repair_respellings",
            "enriched",
            "pair_months",
        ]
        return (
            options
            | {name: getattr(self, name) for name in attribute_names}
            | {"payments": self._payments}
        )

    def _splitter(self) -> Splitter:
        if self.word_pairs:
            return PhraseSplitter(
                self.read("splitter_words"), Output(self.spark, self.word_pairs).read()
            )
        return WordSplitter(self.read("splitter_words"))

    def _checkpoint(self, name: str) -> OnnxTextModel:
        if _is_path(name):
            return OnnxTextModel.from_folder(self.spark, name)
        return OnnxTextModel.from_table(self.read("text_checkpoints"), name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


Source = str | Tables


def _is_path(name: str) -> bool:
    return "/" in name or "." in name
