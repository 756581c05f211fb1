"""Distillation queries over the corpus and the teacher model's replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.chat import STUDENT_INSTRUCTION, TEACHER_INSTRUCTION
from tickertone.jobs import learning, teaching
from tickertone.models.settings import STUB_BACKEND, configured_backend
from tickertone.plans import distillation
from tickertone.plans.distillation import TEACHER_TEMPERATURE, filter_split
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.tables import read_table

_JUDGED_REPLIES = f"""cut AS (
    SELECT *, string_split({sql.strip("response")}, '<think>') AS parts,
        CASE WHEN len(parts) > 1
            THEN {sql.strip("replace(parts[1], '[Augmented Text]', '')")} END AS input,
        '<think>' || parts[2] AS answer
    FROM teacher_replies),
judged AS (
    SELECT *, CASE WHEN response IS NULL THEN 'call_failed' WHEN answer IS NULL THEN 'no_think'
        WHEN input = '' THEN 'empty_text'
        WHEN {sql.object_list("parsed")} IS NULL THEN 'invalid_answer' ELSE 'kept' END AS outcome
    FROM (
        SELECT *, {sql.strict_json("remainder")} AS parsed
        FROM (SELECT *, {sql.strip_think_blocks("answer")} AS remainder FROM cut)))"""


def take_first_texts(
    spark: SparkSession, data_dir: str, split_name: str = "train", count: int = 500
) -> DataFrame:
    """Return the first `count` texts of a split as the batch to send to the teacher model."""
    return distillation.first_texts(
        read_table(spark, data_dir, "corpus_texts"), split_name, count
    )


TAKE_FIRST_TEXTS_SQL = """
SELECT text_id, (row_number() OVER (ORDER BY text_id) - 1)::INT AS row_no, text
FROM corpus_texts WHERE split_name = 'train' QUALIFY row_no < 500
"""


def teacher_requests(
    spark: SparkSession, data_dir: str, instruction: str = TEACHER_INSTRUCTION
) -> DataFrame:
    """Build the teacher chat request for each training text, with one row per message."""
    texts = filter_split(read_table(spark, data_dir, "corpus_texts"), "train")
    temperature = F.lit(TEACHER_TEMPERATURE).alias("temperature")
    return (
        distillation.with_messages(texts.filter(F.isnotnull("text")), instruction)
        .select("text_id", F.posexplode("messages").alias("message_pos", "message"))
        .select("text_id", "message_pos", "message.*", temperature)
    )


TEACHER_REQUESTS_SQL = """
SELECT text_id, unnest([0, 1]) AS message_pos, unnest(['system', 'user']) AS role,
    unnest([
        'Add a competitor if only one company is named, reason in think tags, '
            || 'then list the signals as JSON.',
        'Input: ' || text
    ]) AS content,
    0.2::DOUBLE AS temperature
FROM corpus_texts WHERE split_name = 'train' AND text IS NOT NULL
"""


def teacher_label_corpus(
    spark: SparkSession, data_dir: str, temperature: float = TEACHER_TEMPERATURE
) -> DataFrame:
    """Label every training text with the configured teacher model and store each reply or error.

    Calls to a real model are rate-limited to ten per second unless the session config overrides it.
    """
    replies = _label_training_texts(spark, data_dir, temperature)
    return replies.select(
        "text_id", "response", F.isnotnull("call_error").alias("failed")
    )


def _label_training_texts(
    spark: SparkSession, data_dir: str, temperature: float
) -> DataFrame:
    texts = filter_split(read_table(spark, data_dir, "corpus_texts"), "train")
    teacher = configured_backend(spark, "teacher", STUB_BACKEND)
    output_dir = new_scratch_folder(spark, "teacher-replies")
    return teaching.label_texts(
        texts, teacher.call, output_dir, teacher.policy, temperature
    ).read()


TEACHER_LABEL_CORPUS_SQL = f"""
SELECT text_id,
    CASE WHEN regexp_matches(text, {sql.CASHTAG}) THEN '[Augmented Text]\n' || text
        || '\n<think>counted</think>\n' || {sql.lexicon_signals_json("text")} END AS response,
    response IS NULL AS failed
FROM corpus_texts WHERE split_name = 'train'
"""


def augment_corpus_with_teacher_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the full corpus with competitors and score every company using the teacher model.

    The backend is set by `spark.tickertone.teacher` and defaults to the stub, which scores
    companies but adds no competitors. The `teacher` column records which backend was used.
    """
    backend = configured_backend(spark, "teacher", STUB_BACKEND)
    corpus = read_table(spark, data_dir, "corpus_texts")
    output_dir = new_scratch_folder(spark, "augmented")
    replies = teaching.augment_texts(corpus, backend.call, output_dir, backend.policy)
    audit = distillation.augmentation_audit(corpus, replies.read())
    return audit.withColumn("teacher", F.lit(backend.name))


def validate_teacher_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply into augmented text and answer, and quarantine invalid replies.

    A reply is invalid if the call failed, if it has no think tag or no text before the tag, or if
    its answer does not parse as JSON signals.
    """
    replies = read_table(spark, data_dir, "teacher_replies")
    output_table = teaching.write_replies_by_verdict(
        replies, new_scratch_folder(spark, "sorted-replies")
    )
    return output_table.read().select(
        "reply_id", "text_id", "outcome", "input", "answer"
    )


VALIDATE_TEACHER_REPLIES_SQL = f"""
WITH {_JUDGED_REPLIES} SELECT reply_id, text_id, outcome, input, answer FROM judged
"""


def distillation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count teacher replies and texts by corpus split and validation outcome."""
    return distillation.outcome_report(*_read_corpus_and_replies(spark, data_dir))


DISTILLATION_REPORT_SQL = f"""
WITH {_JUDGED_REPLIES}
SELECT split_name, coalesce(judged.outcome, 'not_started') AS outcome,
    count(reply_id) AS n_replies, count(DISTINCT text_id) AS n_texts
FROM corpus_texts LEFT JOIN judged USING (text_id) GROUP BY ALL
"""


def resume_distillation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the texts that still need labels after an interrupted or partially failed run.

    A text is complete once any of its replies has a think tag, which avoids paying for a
    successful call twice.
    """
    corpus, replies = _read_corpus_and_replies(spark, data_dir)
    pending = teaching.write_pending(
        corpus, replies, new_scratch_folder(spark, "pending-texts")
    )
    return pending.read().drop("split_name")


RESUME_DISTILLATION_SQL = """
SELECT text_id, text, count(reply_id) AS n_attempts,
    CASE WHEN n_attempts = 0 THEN 'not_started'
        WHEN last(response ORDER BY reply_id) IS NULL THEN 'call_failed'
        ELSE 'no_think' END AS reason,
    last(call_error ORDER BY reply_id) AS last_error
FROM corpus_texts LEFT JOIN teacher_replies USING (text_id) WHERE split_name = 'train'
GROUP BY text_id, text HAVING count(*) FILTER (contains(response, '<think>')) = 0
"""


def distill_training_set(
    spark: SparkSession, data_dir: str, instruction: str = STUDENT_INSTRUCTION
) -> DataFrame:
    """Build the student model's chat-formatted training set from the teacher replies.

    Uses the earliest reply with a think tag for each text. The content before the tag is the
    student's input, and the reasoning and signals are the target completion.
    """
    corpus, replies = _read_corpus_and_replies(spark, data_dir)
    output_dir = new_scratch_folder(spark, "distilled")
    distilled = teaching.distill(corpus, replies, output_dir, instruction=instruction)
    return distilled.dataset.read().withColumnRenamed("text", "example")


DISTILL_TRAINING_SET_SQL = f"""
WITH {_JUDGED_REPLIES}
SELECT text_id, reply_id,
    '<|im_start|>system\nRate each company.<|im_end|>\n<|im_start|>user\nInput: ' || input
        || '<|im_end|>\n<|im_start|>assistant\n' || answer || '<|im_end|>\n' AS example
FROM cut JOIN corpus_texts USING (text_id) WHERE split_name = 'train' AND answer IS NOT NULL
QUALIFY reply_id = min(reply_id) OVER (PARTITION BY text_id)
"""


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label training texts with the configured teacher and build chat examples in one run."""
    corpus = read_table(spark, data_dir, "corpus_texts")
    replies = _label_training_texts(spark, data_dir, TEACHER_TEMPERATURE)
    distilled = teaching.distill(
        corpus, replies, new_scratch_folder(spark, "training-set")
    )
    return distilled.dataset.read().select("text_id", F.col("text").alias("example"))


BUILD_TRAINING_SET_SQL = f"""
WITH teacher_replies AS (SELECT *, text_id AS reply_id FROM ({TEACHER_LABEL_CORPUS_SQL}))
SELECT text_id, example FROM ({DISTILL_TRAINING_SET_SQL})
"""


def corpus_to_packed_blocks(
    spark: SparkSession, data_dir: str, instruction: str = STUDENT_INSTRUCTION
) -> DataFrame:
    """Build packed training shards from the corpus and teacher replies in one run.

    Each shard covers a range of 1,000 text IDs. Its examples are packed in order into
    2,048-token blocks.
    """
    corpus, replies = _read_corpus_and_replies(spark, data_dir)
    output_dir = new_scratch_folder(spark, "shards")
    return teaching.distill_and_pack(
        corpus, replies, output_dir, instruction=instruction
    ).read()


_DISTILLED_ITEMS = f"""
    SELECT 2048 AS max_tokens, floor(text_id / 1000)::BIGINT AS shard,
        text_id AS example_id, example AS text
    FROM ({DISTILL_TRAINING_SET_SQL})"""

CORPUS_TO_PACKED_BLOCKS_SQL = f"""
WITH RECURSIVE {sql.next_fit_ctes(_DISTILLED_ITEMS)}
SELECT shard, block_no, n_examples, n_tokens, text FROM blocks
"""


def train_student_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the teacher into a lightweight scorer and use it to score the validation texts.

    The scorer is a ridge regression on word features. Its target is the teacher's score for the
    first company in each text.
    """
    corpus, replies = _read_corpus_and_replies(spark, data_dir)
    result = learning.train_student(
        corpus, replies, new_scratch_folder(spark, "student")
    )
    return result.predictions.select("text_id", "target", "predicted")


def hard_negative_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a student iteratively, moving hard negatives from validation to training.

    Runs three training rounds. A hard negative is a text with an absolute error above 0.5.
    """
    corpus, replies = _read_corpus_and_replies(spark, data_dir)
    history = learning.improve_student(
        corpus, replies, new_scratch_folder(spark, "improvement")
    )
    return history.select("round_no", "text_id", "target", "predicted", "mined")


def classify_corpus_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bearish/bullish/neutral classifier as a baseline for the language model."""
    corpus = read_table(spark, data_dir, "corpus_texts")
    result = learning.train_classifier(corpus, new_scratch_folder(spark, "classifier"))
    return result.predictions.select(
        "text_id", "human_label", "predicted_label", "confidence"
    )


def _read_corpus_and_replies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("corpus_texts", "teacher_replies")
    ]
