"""Student model evaluation queries: predictions, hard negatives and loss."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import datasets
from tickertone.models.settings import STUB_BACKEND, configured_backend
from tickertone.plans import evaluation, examples, training_runs
from tickertone.plans.completions import Generator
from tickertone.plans.distillation import filter_split
from tickertone.plans.evaluation import SENTIMENT_RUBRIC, PER_COMPANY_RUBRIC
from tickertone.queries import sql_parts as sql
from tickertone.session import new_scratch_folder
from tickertone.sources.tables import read_table

_GRADES = f"""{sql.EXAMPLES_CTE},
truths AS (
    SELECT example_id, text, {sql.json_number("parsed", "$.sentiment")} AS truth
    FROM (
        SELECT *, replace(string_split(text, {sql.HEADER_OPENER})[2], '<|eot_id|>', '') AS answer,
            {sql.strict_json("answer")} AS parsed
        FROM examples WHERE split_name = 'valid')
    WHERE truth IS NOT NULL),
predictions AS (
    SELECT *, {sql.json_number("parsed", "$.sentiment")} AS predicted
    FROM (
        SELECT DISTINCT *, {sql.strip("completion")} AS reply, {sql.strict_json("reply")} AS parsed
        FROM student_replies WHERE completion IS NOT NULL)),
grades AS (
    SELECT *, CASE WHEN parsed IS NULL THEN 'invalid_json' WHEN predicted IS NULL THEN 'bad_shape'
        WHEN abs(predicted - truth) > 0.5 THEN 'sentiment_error' END AS failure
    FROM truths JOIN predictions USING (example_id))"""

_LOSS_POINTS = """points AS (
    SELECT run_id, iteration, CASE WHEN isfinite(train_loss) THEN train_loss END AS own_train_loss,
        CASE WHEN isfinite(val_loss) THEN val_loss END AS val_loss
    FROM training_log
    QUALIFY row_number() OVER (PARTITION BY run_id, iteration ORDER BY logged_at DESC) = 1)"""


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save validation examples where the student's JSON is invalid or its error exceeds 0.5.

    Evaluates the checkpoint at iteration 200. The ground-truth example is saved rather than the
    student's answer, so the output can be used directly for training.
    """
    lines, replies = _read_validation_and_replies(spark, data_dir)
    mined = datasets.mine(
        lines, replies, new_scratch_folder(spark, "mined"), rubrics=[SENTIMENT_RUBRIC]
    )
    return mined.hard_negatives.select(
        "example_id", "failure", "truth", "predicted", "text"
    )


MINE_HARD_NEGATIVES_SQL = f"""
WITH {_GRADES}
SELECT example_id, failure, truth, predicted, text FROM grades
WHERE iteration = 200 AND failure IS NOT NULL
"""


def mine_multi_ticker_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine hard negatives among multi-company examples, comparing sentiment per ticker.

    An answer fails if it omits an expected ticker or its absolute error on one exceeds 0.5. Extra
    tickers are ignored.
    """
    lines, replies = _read_validation_and_replies(spark, data_dir)
    output_dir = new_scratch_folder(spark, "mined-per-company")
    mined = datasets.mine(lines, replies, output_dir, rubrics=[PER_COMPANY_RUBRIC])
    return mined.hard_negatives.select("example_id", "failure", "text")


def _ratings_sql(answers_table: str) -> str:
    return f"""
    SELECT *, list_transform(objects, lambda o: {sql.json_string("o", "$.ticker")}) AS tickers,
        list_transform(objects, lambda o: {sql.json_number("o", "$.sentiment")}) AS scores,
        coalesce(list_count(tickers) + list_count(scores) = 2 * len(objects), false) AS well_formed
    FROM (
        SELECT *, {sql.object_list("parsed")} AS objects
        FROM (
            SELECT *, {sql.strict_json("remainder")} AS parsed
            FROM (SELECT *, {sql.strip_think_blocks("answer")} AS remainder FROM {answers_table})))"""


MINE_MULTI_TICKER_NEGATIVES_SQL = f"""
WITH {sql.EXAMPLES_CTE},
expected AS (
    SELECT *, replace(string_split(text, {sql.CHATML_OPENER})[2], '<|im_end|>', '') AS answer
    FROM examples WHERE split_name = 'valid'),
given AS (
    SELECT DISTINCT example_id, completion AS answer FROM student_replies
    WHERE iteration = 200 AND completion IS NOT NULL)
SELECT example_id,
    CASE WHEN p.parsed IS NULL THEN 'invalid_json' WHEN NOT p.well_formed THEN 'bad_shape'
        WHEN NOT list_has_all(p.tickers, t.tickers) THEN 'missing_ticker'
        WHEN list_max(list_transform(t.tickers, lambda name: abs(
            p.scores[list_position(p.tickers, name)] - t.scores[list_position(t.tickers, name)]
        ))) > 0.5 THEN 'sentiment_error' END AS failure,
    text
FROM ({_ratings_sql("expected")}) t JOIN ({_ratings_sql("given")}) p USING (example_id)
WHERE t.well_formed AND failure IS NOT NULL
"""


def evaluate_and_mine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured model on the validation examples and mine hard negatives.

    Each example is prompted and graded in its own chat template format.
    """
    work_dir = new_scratch_folder(spark, "evaluated")
    model = configured_backend(spark, "model", STUB_BACKEND)
    lines = filter_split(read_table(spark, data_dir, "example_lines"), "valid")
    replies = datasets.run_validation_inference(
        lines, Generator.of(model), work_dir / "student_replies"
    )
    mined = datasets.mine(lines, replies.attempts.read(), work_dir)
    return mined.hard_negatives.select("example_id", "dialect", "failure", "text")


EVALUATE_AND_MINE_SQL = rf"""
WITH {sql.EXAMPLES_CTE},
one_sentiment AS (
    WITH student_replies AS (
        SELECT example_id, 200 AS iteration,
            printf('{{"sentiment":%.2f}}', {sql.lexicon_score("prompt")}) AS completion
        FROM (SELECT *, string_split(text, {sql.HEADER_OPENER})[1] AS prompt FROM examples))
    FROM (WITH {_GRADES} FROM grades)),
per_company AS (
    WITH student_replies AS (
        SELECT example_id, 200 AS iteration, {sql.lexicon_signals_json("input")} AS completion
        FROM (
            SELECT *, regexp_replace(string_split(text, {sql.CHATML_OPENER})[1],
                '(?s)^.*?<\|im_start\|>user\nInput: ', '') AS input
            FROM examples ANTI JOIN one_sentiment USING (example_id)))
    FROM ({MINE_MULTI_TICKER_NEGATIVES_SQL}))
SELECT example_id, 'header' AS dialect, failure, text FROM one_sentiment WHERE failure IS NOT NULL
UNION ALL SELECT example_id, 'chatml', failure, text FROM per_company
"""


def reinject_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next dataset version, with hard negatives moved to the training split.

    They are removed from the validation split to prevent data leakage into the next evaluation.
    """
    updated_examples = datasets.reinject(
        read_table(spark, data_dir, "example_lines"),
        read_table(spark, data_dir, "student_replies"),
        new_scratch_folder(spark, "second-version"),
        rubrics=[SENTIMENT_RUBRIC],
    )
    return updated_examples.select("example_id", "new_split", "is_hard", "text")


REINJECT_HARD_NEGATIVES_SQL = f"""
WITH {_GRADES}, hard AS (SELECT example_id, failure FROM grades WHERE iteration = 200)
SELECT example_id, if(failure IS NULL, split_name, 'train') AS new_split,
    failure IS NOT NULL AS is_hard, text
FROM examples LEFT JOIN hard USING (example_id) WHERE split_name IN ('train', 'valid')
"""


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each validation example's true sentiment with every checkpoint's prediction."""
    lines, replies = _read_validation_and_replies(spark, data_dir)
    return evaluation.errors_by_checkpoint(examples.get_valid_examples(lines), replies)


PREDICTION_ERRORS_SQL = f"""
WITH {_GRADES}, expected AS (
    SELECT *, unnest((SELECT list(DISTINCT iteration) FROM student_replies)) AS iteration
    FROM truths)
SELECT example_id, iteration, truth, completion IS NOT NULL AS answered, predicted,
    abs(predicted - truth) AS abs_error
FROM expected LEFT JOIN predictions USING (example_id, iteration)
"""


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each checkpoint how many validation examples were tested and failed, and why."""
    lines, replies = _read_validation_and_replies(spark, data_dir)
    return evaluation.checkpoint_report(examples.get_valid_examples(lines), replies)


EVALUATION_REPORT_SQL = f"""
WITH {_GRADES}
SELECT iteration, count(*) AS n_tested,
    count(*) FILTER (failure = 'invalid_json') AS n_invalid_json,
    count(*) FILTER (failure = 'bad_shape') AS n_bad_shape,
    count(*) FILTER (failure = 'sentiment_error') AS n_sentiment_error,
    count(*) FILTER (failure IS NULL) AS n_passed, avg(abs(predicted - truth)) AS mean_abs_error
FROM grades GROUP BY iteration
"""


def checkpoint_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examples that passed at an earlier checkpoint but fail at the latest one.

    These regressions are example-level evidence of overfitting.
    """
    lines, replies = _read_validation_and_replies(spark, data_dir)
    return evaluation.regressions(examples.get_valid_examples(lines), replies)


CHECKPOINT_REGRESSIONS_SQL = f"""
WITH {_GRADES}
SELECT example_id, max(iteration) AS last_iteration,
    max(iteration) FILTER (failure IS NULL) AS last_passed_iteration,
    count(*) AS n_tested, count(*) FILTER (failure IS NULL) AS n_passed
FROM grades GROUP BY example_id HAVING n_passed > 0 AND last(failure ORDER BY iteration) IS NOT NULL
"""


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's training and validation loss, flagging iterations after the best one."""
    log = read_table(spark, data_dir, "training_log")
    return training_runs.compute_loss_curves(training_runs.get_latest_losses(log))


LOSS_CURVE_SQL = f"""
WITH {_LOSS_POINTS}, filled AS (
    SELECT *, last_value(own_train_loss IGNORE NULLS)
        OVER (PARTITION BY run_id ORDER BY iteration DESC) AS train_loss
    FROM points)
SELECT run_id, iteration, train_loss, val_loss, val_loss - train_loss AS gap,
    val_loss - lag(val_loss) OVER (PARTITION BY run_id ORDER BY iteration) AS val_delta,
    iteration > first_value(iteration) OVER (PARTITION BY run_id ORDER BY val_loss, iteration)
        AS past_best
FROM filled WHERE val_loss IS NOT NULL
"""


def best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the checkpoint with the lowest validation loss in each run, for deployment.

    Ties are broken by earliest iteration. `overfit` is true if the run's final validation loss is
    higher than this minimum.
    """
    log = read_table(spark, data_dir, "training_log")
    return training_runs.find_best_checkpoints(training_runs.get_latest_losses(log))


BEST_CHECKPOINT_SQL = f"""
WITH {_LOSS_POINTS}
SELECT run_id, iteration, val_loss, max(iteration) OVER run AS last_iteration,
    arg_max(val_loss, iteration) OVER run AS last_val_loss, last_val_loss > val_loss AS overfit
FROM points WHERE val_loss IS NOT NULL WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, iteration) = 1
"""


def _read_validation_and_replies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = filter_split(read_table(spark, data_dir, "example_lines"), "valid")
    return lines, read_table(spark, data_dir, "student_replies")
