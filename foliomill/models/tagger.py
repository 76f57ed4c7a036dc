"""A named entity tagger trained on the first-sentence mentions stored by earlier runs.

Names, dates and amounts occur within phrases of capitalized words and numbers. A multinomial
logistic regression predicts each word's BIO tag (begin, inside or outside) from its shape, affixes
and neighbours. Consecutive words are then merged into spans, so a mention can have any length.
"""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.operators.partitioning import partition_by
from foliomill.workspace import materialize

N_FEATURES = 2**14
BEGINS, CONTINUES, OUTSIDE = "B", "I", "O"

# A capitalized word, an amount or an ampersand. A comma before a number is kept, as in a date.
_WORD = r"(?:\p{Lu}[\p{L}'\-]*+|[$€£]?[0-9]++(?:[.,][0-9]++)*+|&)(?:,(?= [0-9]))?"
_PHRASE = rf"(?<![\p{{L}}\p{{N}}]){_WORD}(?: {_WORD})*+"
# Offsets of the context window used for a word's features, including the word itself.
_CONTEXT_OFFSETS = range(-2, 4)
_SENTENCE_END = r"[.!?](?:\s|\z)|\z"


class EntityTagger:
    """Tags mentions of the entity types present in its training records."""

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def fit(
        cls, records: DataFrame, key: str, reg_param: float = 5e-5, iterations: int = 40
    ) -> "EntityTagger":
        """Train on records whose ``nlp`` lists the mentions in the first sentence of ``text``."""
        annotated_df = records.dropna(subset=["text", "nlp"])
        # A word without a stored mention is a valid negative example only in the annotated range.
        sentence_end = F.regexp_instr("text", F.lit(_SENTENCE_END))
        annotated_end = F.greatest(sentence_end, F.array_max("nlp.char_end"))
        words_df = _words(
            annotated_df.withColumn("text", F.left("text", annotated_end)), key
        )
        mentions_df = annotated_df.select(key, F.inline("nlp")).filter(
            "char_begin < char_end"
        )
        positions = F.explode(F.sequence("char_begin", F.col("char_end") - 1))
        bio_prefix = F.when(F.col("position") == F.col("char_begin"), BEGINS).otherwise(
            CONTINUES
        )
        tags_df = mentions_df.withColumn("position", positions).select(
            key,
            F.col("position").alias("char_begin"),
            F.concat(bio_prefix, "ner").alias("tag"),
        )
        training_df = materialize(
            words_df.join(tags_df.hint("merge"), [key, "char_begin"], "left").select(
                "clues", F.coalesce("tag", F.lit(OUTSIDE)).alias("kind")
            )
        )
        if training_df.isEmpty():
            raise ValueError("no record has a text with stored mentions to learn from")
        stages = [
            StringIndexer(
                inputCol="kind", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(inputCol="clues", outputCol="features", numFeatures=N_FEATURES),
            LogisticRegression(
                family="multinomial",
                regParam=reg_param,
                maxIter=iterations,
                standardization=False,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(training_df))

    @classmethod
    def load(cls, path: str) -> "EntityTagger":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        self._stages.save(path)

    def tag(self, documents: DataFrame, key: str) -> DataFrame:
        """Return one row per mention with ``key``, offsets, ``text``, ``ner`` and ``confidence``."""
        indexer, *scoring_stages = self._stages.stages
        tags = indexer.labels
        entity_types = sorted({tag[1:] for tag in tags if tag != OUTSIDE}) or [OUTSIDE]

        def sum_probabilities(predicate: Callable[[str], bool]) -> Column:
            matching_probs = (
                F.col("chances")[i] for i, tag in enumerate(tags) if predicate(tag)
            )
            return sum(matching_probs, F.lit(0.0))

        def argmax(probabilities: Mapping[str, Column]) -> Column:
            candidates = (
                F.struct(prob.alias("chance"), F.lit(name).alias("name"))
                for name, prob in probabilities.items()
            )
            return F.array_max(F.array(*candidates))

        best_prefix = argmax(
            {
                prefix: sum_probabilities(lambda tag: tag[0] == prefix)
                for prefix in (BEGINS, CONTINUES, OUTSIDE)
            }
        )
        best_type = argmax(
            {
                entity_type: F.avg(
                    sum_probabilities(lambda tag: tag[1:] == entity_type)
                )
                for entity_type in entity_types
            }
        )
        phrase_window = Window.partitionBy(key, "phrase_no").orderBy("at")
        is_consecutive = F.lag("at").over(phrase_window).eqNullSafe(F.col("at") - 1)
        is_span_start = (F.col("role") == BEGINS) | ~is_consecutive
        mention_text = F.array_join(
            F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " "
        )
        return (
            PipelineModel(scoring_stages)
            .transform(_words(documents, key))
            .withColumn("chances", vector_to_array("probability"))
            .withColumn("role", best_prefix["name"])
            # Drop rows with explode: a filter would make Spark rescore each word for every reference.
            .select("*", F.explode(F.when(F.col("role") != OUTSIDE, F.array("role"))))
            .withColumn("run", F.count_if(is_span_start).over(phrase_window))
            .groupBy(key, "phrase_no", "run")
            .agg(
                F.min("char_begin").alias("char_begin"),
                mention_text.alias("text"),
                best_type.alias("kind"),
            )
            .withColumn("char_end", F.col("char_begin") + F.length("text"))
            .select(key, "char_begin", "char_end", "text", "kind.name", "kind.chance")
            .withColumnsRenamed({"name": "ner", "chance": "confidence"})
        )


def _extract_phrases(documents: DataFrame, key: str) -> DataFrame:
    """Return each phrase's ``words``, ``start`` and ``mark`` (shape of the preceding character)."""
    segments = F.arrays_zip(
        F.split("text", _PHRASE).alias("gap"),
        F.regexp_extract_all("text", F.lit(_PHRASE), 0).alias("phrase"),
    )
    gap = F.col("piece.gap")
    phrase = F.col("piece.phrase")
    end_offset = F.sum(F.length(gap) + F.length(phrase)).over(
        Window.partitionBy(key).orderBy("phrase_no")
    )
    return (
        partition_by(documents.select(key, "text"), key)
        .select(key, F.posexplode(segments).alias("phrase_no", "piece"))
        .filter(phrase.isNotNull())
        .select(
            key,
            "phrase_no",
            (end_offset - F.length(phrase)).cast("int").alias("start"),
            _word_shape(F.right(F.rtrim(gap), F.lit(1))).alias("mark"),
            F.split(phrase, " ").alias("words"),
        )
    )


def _words(documents: DataFrame, key: str) -> DataFrame:
    """Return each phrase's words with their index (``at``), ``char_begin`` and features (``clues``)."""
    phrase_window = Window.partitionBy(key, "phrase_no").orderBy("at")
    token_width = F.length("word") + 1
    token_attrs = F.struct(
        F.lower("word").alias("word"), _word_shape(F.col("word")).alias("shape")
    )
    context = F.array(
        *(
            F.lead("described", offset).over(phrase_window)
            for offset in _CONTEXT_OFFSETS
        )
    )
    char_begin = (
        F.col("start") + F.sum(token_width).over(phrase_window) - token_width
    ).cast("int")
    return (
        _extract_phrases(documents, key)
        .select(
            key, "phrase_no", "start", "mark", F.posexplode("words").alias("at", "word")
        )
        .withColumn("described", token_attrs)
        .withColumns({"char_begin": char_begin, "around": context})
        .select(
            key,
            "phrase_no",
            "at",
            "word",
            "char_begin",
            _token_features().alias("clues"),
        )
    )


def _token_features() -> Column:
    context = {offset: F.col("around")[i] for i, offset in enumerate(_CONTEXT_OFFSETS)}
    shapes = {
        offset: F.coalesce(context[offset]["shape"], F.lit(""))
        for offset in _CONTEXT_OFFSETS
    }
    boundary_flags = [context[-1].isNull(), context[1].isNull()]
    features = {
        "shape": [shapes[-1], shapes[0], shapes[1]],
        "layout": [*shapes.values()],
        "opening": [*shapes.values(), F.when(F.col("at") < 2, F.col("mark"))],
        "placed": [context[0]["word"], *boundary_flags],
    }
    for offset in _CONTEXT_OFFSETS:
        features[f"word {offset}"] = [context[offset]["word"]]
    for offset, suffix_length in product((-1, 0, 1, 2), (1, 2, 3, 4)):
        features[f"ending {offset} {suffix_length}"] = [
            F.right(context[offset]["word"], F.lit(suffix_length))
        ]
    return F.array(
        *(F.concat_ws("|", F.lit(name), *parts) for name, parts in features.items())
    )


def _word_shape(text: Column) -> Column:
    """Collapse runs of uppercase letters, lowercase letters and digits to ``X``, ``x`` and ``9``."""
    for pattern, symbol in ((r"\p{Lu}+", "X"), (r"\p{Ll}+", "x"), ("[0-9]+", "9")):
        text = F.regexp_replace(text, pattern, symbol)
    return text
