"""Queries over the chat example files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.chat import STUDENT_INSTRUCTION
from tickertone.jobs import datasets
from tickertone.models.tokens import Tokenizer, whitespace_tokenizer
from tickertone.plans import examples
from tickertone.plans.distillation import filter_split
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources import jsonl
from tickertone.sources.manifests import read_from_manifest
from tickertone.sources.tables import read_table


def load_example_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse and validate the example files, quarantining invalid lines.

    A valid line is a single JSON object with a string `text` field. If `strict` is set, an invalid
    line fails the job.
    """
    lines = read_table(spark, data_dir, "example_lines")
    datasets.quarantine_invalid_lines(
        lines, new_scratch_folder(spark, "loaded-examples"), strict
    )
    parsed = examples.parse_lines(lines)
    return parsed.select("example_id", "split_name", "status", "text", "n_members")


LOAD_EXAMPLE_FILES_SQL = f"""
WITH {sql.EXAMPLES_CTE}
SELECT example_id, split_name,
    CASE WHEN record IS NULL THEN 'invalid_json' WHEN text IS NULL THEN 'no_text'
        ELSE 'ok' END AS status,
    text, CASE WHEN json_type(record) = 'OBJECT' THEN len(json_keys(record))::INT END AS n_members
FROM lines
"""


def append_and_replace_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the examples twice, appending to `train` and overwriting `valid`, and count copies."""
    work_dir = new_scratch_folder(spark, "exported-examples")
    all_examples = _read_examples(spark, data_dir)
    for _ in range(2):
        train = jsonl.append_examples(
            filter_split(all_examples, "train"), work_dir / "train"
        )
        valid = jsonl.replace_examples(
            filter_split(all_examples, "valid"), work_dir / "valid"
        )
    return (
        train.read()
        .withColumn("dataset", F.lit("train"))
        .unionByName(valid.read().withColumn("dataset", F.lit("valid")))
        .groupBy("dataset", "example_id", "text")
        .agg(F.count("*").alias("n_copies"))
    )


APPEND_AND_REPLACE_EXAMPLES_SQL = f"""
WITH {sql.EXAMPLES_CTE}
SELECT split_name AS dataset, example_id, text, if(split_name = 'train', 2, 1)::BIGINT AS n_copies
FROM examples WHERE split_name IN ('train', 'valid')
"""


def split_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split all examples into disjoint training and validation sets at a 5:1 ratio.

    Splitting on a hash of the text is deterministic and keeps duplicates in the same set.
    """
    lines = read_table(spark, data_dir, "example_lines")
    assigned = datasets.resplit(lines, new_scratch_folder(spark, "resplit"))
    return assigned.select("example_id", "new_split", "text")


def release_trainer_dataset(
    spark: SparkSession,
    data_dir: str,
    instructions: Sequence[str] = ("Rate the text.", STUDENT_INSTRUCTION),
) -> DataFrame:
    """Release the training and validation files, and read them back through the manifest.

    Each instruction produces one release at the same path, with every well-formed chat rewritten
    in the serving prompt format. The manifest points only to the latest release.
    """
    lines = read_table(spark, data_dir, "example_lines")
    release_dir = new_scratch_folder(spark, "release")
    for instruction in instructions:
        datasets.release(lines, release_dir, instruction)
    return read_from_manifest(release_dir, jsonl.EXAMPLE_RECORD_SCHEMA)


def _extract_turns_sql(turn_pattern: str) -> str:
    """Build SQL that extracts the system, user and assistant contents, or NULL on no match."""
    chat_pattern = "".join(
        turn_pattern.replace("ROLE", role) for role in ("system", "user", "assistant")
    )
    pattern = rf"'(?s)^(?:<\|begin_of_text\|>)?{chat_pattern}$'"
    contents = f"regexp_extract(text, {pattern}, ['system', 'asked', 'answer'])"
    return f"CASE WHEN regexp_matches(text, {pattern}) THEN {contents} END"


RELEASE_TRAINER_DATASET_SQL = f"""
WITH {sql.EXAMPLES_CTE},
chats AS (
    SELECT split_name, example_id, unnest(coalesce(
        {_extract_turns_sql(r"<\|im_start\|>ROLE\n(.*?)<\|im_end\|>\n")},
        {_extract_turns_sql(r"<\|start_header_id\|>ROLE<\|end_header_id\|>\n\n(.*?)<\|eot_id\|>")}))
    FROM examples WHERE split_name IN ('train', 'valid'))
SELECT split_name, row_number() OVER (PARTITION BY split_name ORDER BY example_id) - 1 AS line_no,
    example_id,
    '<|im_start|>system\nRate each company.<|im_end|>\n<|im_start|>user\n' || asked
        || '<|im_end|>\n<|im_start|>assistant\n' || answer || '<|im_end|>\n' AS text
FROM chats WHERE NOT contains(system || ' ' || asked || ' ' || answer, '<|')
"""


def split_prompt_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each example into its prompt and expected answer."""
    turns = examples.with_turns(_read_examples(spark, data_dir))
    return turns.select("example_id", "dialect", "prompt", "answer", "n_openers")


SPLIT_PROMPT_ANSWER_SQL = f"""
WITH {sql.EXAMPLES_CTE}, marked AS (
    SELECT *, CASE
        WHEN contains(text, {sql.HEADER_OPENER}) THEN ['header', {sql.HEADER_OPENER}, '<|eot_id|>']
        WHEN contains(text, {sql.CHATML_OPENER}) THEN ['chatml', {sql.CHATML_OPENER}, '<|im_end|>']
        END AS marks, string_split(text, marks[2]) AS parts
    FROM examples)
SELECT example_id, coalesce(marks[1], 'none') AS dialect, parts[1] || marks[2] AS prompt,
    replace(parts[2], marks[3], '') AS answer,
    if(marks IS NULL, 0, len(parts) - 1)::INT AS n_openers
FROM marked
"""


def count_example_tokens(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer = whitespace_tokenizer
) -> DataFrame:
    """Count the tokens in each example and flag examples that exceed the block size."""
    token_counts = examples.with_token_counts(
        _read_examples(spark, data_dir), tokenizer
    )
    return token_counts.select("example_id", "n_tokens", examples.is_oversized())


COUNT_EXAMPLE_TOKENS_SQL = rf"""
WITH {sql.EXAMPLES_CTE}
SELECT example_id, len(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS n_tokens,
    n_tokens > 2048 AS oversized
FROM examples
"""


def pack_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the full training set into blocks, in order, and write the packed file.

    Packing reduces padding during training. It uses next-fit: an example is added to the current
    block if the total fits in 2,048 tokens, and starts a new block otherwise. Examples are never
    split, so an oversized example gets its own block.
    """
    lines = filter_split(read_table(spark, data_dir, "example_lines"), "train")
    return datasets.pack(lines, new_scratch_folder(spark, "packed")).dataset.read()


def _training_blocks_sql(token_limits: str, shard: str) -> str:
    items_sql = f"""
        SELECT unnest([{token_limits}]) AS max_tokens, {shard}::BIGINT AS shard, example_id, text
        FROM examples WHERE split_name = 'train'"""
    return f"RECURSIVE {sql.EXAMPLES_CTE}, {sql.next_fit_ctes(items_sql)}"


PACK_TRAINING_SET_SQL = f"""
WITH {_training_blocks_sql("2048", "0")}
SELECT block_no, first_example_id, n_examples, n_tokens, text FROM blocks
"""


def assign_pack_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to a token-limited block within its shard.

    Each shard covers a range of 1,000 ids and can be packed and loaded independently.
    """
    train_examples = filter_split(_read_examples(spark, data_dir), "train")
    return examples.block_assignments(examples.with_token_counts(train_examples))


ASSIGN_PACK_BLOCKS_SQL = f"""
WITH {_training_blocks_sql("2048", "floor(example_id / 1000)")}
SELECT example_id, shard, block_no, n_tokens, used - n_tokens AS token_offset,
    n_tokens > 2048 AS oversized
FROM placed
"""


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the packing density of the training set at several block sizes.

    Examples are packed per shard. `fill` is the mean fraction of block capacity used.
    """
    train_examples = filter_split(_read_examples(spark, data_dir), "train")
    return examples.packing_density(examples.with_token_counts(train_examples))


PACKING_REPORT_SQL = f"""
WITH {_training_blocks_sql("512, 1024, 2048, 4096", "floor(example_id / 1000)")}
SELECT max_tokens, sum(n_examples)::BIGINT AS n_examples, sum(blocks.n_tokens)::BIGINT AS n_tokens,
    count(*) AS n_blocks, sum(n_oversized)::BIGINT AS n_oversized,
    avg(least(blocks.n_tokens, max_tokens) / max_tokens) AS fill
FROM blocks GROUP BY max_tokens
"""


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.get_valid_examples(read_table(spark, data_dir, "example_lines"))
