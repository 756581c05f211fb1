"""Query a teacher model with corpus texts and convert its replies into chat training examples."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions import chat
from tickertone.functions.json_values import JsonMember
from tickertone.functions.text import (
    after_marker,
    before_marker,
    between_markers,
    distinct_cashtags,
    strip,
)
from tickertone.models.interfaces import Teacher
from tickertone.models.settings import TEACHER_POLICY
from tickertone.operators.calls import CallPolicy, with_reply
from tickertone.operators.joins import join_lookup
from tickertone.operators.ordering import with_row_index
from tickertone.operators.parsing import (
    is_json,
    starts_with_brackets,
    with_column_evaluated_once,
    with_json_object,
)
from tickertone.operators.reduce import first_row_per_key
from tickertone.plans.completions import with_signals

TEACHER_TEMPERATURE = 0.2


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split_name") == split_name)


def first_texts(
    corpus: DataFrame, split_name: str = "train", count: int = 500
) -> DataFrame:
    """Return the first `count` texts of a split in corpus order, numbered from 0.

    The sort is distributed and covers only ids, so `count` may be as large as the split.
    """
    texts = filter_split(corpus, split_name).select("text_id", "text")
    indexed_ids = with_row_index(texts.select("text_id"), ["text_id"], "row_no")
    selected = join_lookup(
        texts, indexed_ids.filter(F.col("row_no") < count), ["text_id"]
    )
    return selected.select("text_id", F.col("row_no").cast("int"), "text")


def with_messages(
    texts: DataFrame, instruction: Column | str = chat.TEACHER_INSTRUCTION
) -> DataFrame:
    """Add the teacher request for each text as an ordered array of `messages`."""
    return texts.withColumn(
        "messages", chat.build_teacher_messages("text", F.lit(instruction))
    )


def ask_teacher(
    requests: DataFrame,
    teacher: Teacher,
    policy: CallPolicy = TEACHER_POLICY,
    temperature: float = TEACHER_TEMPERATURE,
) -> DataFrame:
    """Send each row's `messages` to the teacher; return `text_id`, `response` and `call_error`."""
    call_teacher = partial(teacher, temperature=temperature)
    requests = requests.select("text_id", "messages")
    return with_reply(requests, "response", "messages", call_teacher, policy).drop(
        "messages"
    )


def with_competitor(texts: DataFrame) -> DataFrame:
    """Add the most frequently co-occurring company as `competitor` to single-company texts.

    Co-occurrences are counted in both directions between the first company in a text and each
    of the other companies in it.
    """
    tags = F.col("_tags")
    tagged = with_column_evaluated_once(texts, "_tags", distinct_cashtags("text"))
    pairs = tagged.filter(F.size(tags) > 1).select(
        tags[0].alias("lead"), F.explode(F.slice(tags, 2, F.size(tags))).alias("other")
    )
    pair_counts = (
        pairs.selectExpr("stack(2, lead, other, other, lead) AS (_company, competitor)")
        .groupBy("_company", "competitor")
        .count()
    )
    top_competitors = first_row_per_key(
        pair_counts, ["_company"], [-F.col("count"), "competitor"]
    ).drop("count")
    keyed_texts = tagged.withColumn("_company", F.when(F.size(tags) == 1, tags[0]))
    return join_lookup(keyed_texts, top_competitors, ["_company"], "left").drop(
        "_company", "_tags"
    )


def suggesting_competitor(instruction: str) -> Column:
    """Append the row's `competitor`, if any, to the instruction as a suggestion."""
    suggestion = F.concat(F.lit("A fitting competitor is $"), "competitor", F.lit("."))
    return F.concat_ws(" ", F.lit(instruction), suggestion)


def skip_reason(response: Column | str = "response") -> Column:
    """Return `call_failed` or `no_think` if a reply cannot be split, otherwise null."""
    has_think_tag = F.contains(response, F.lit(chat.THINK_START))
    return F.when(F.isnull(response), "call_failed").when(~has_think_tag, "no_think")


def with_input_and_answer(replies: DataFrame) -> DataFrame:
    """Split each response at its first think tag into the augmented `input` and the `answer`.

    The answer is truncated at a second opening tag. Both columns are null if there is no tag.
    """
    response = strip("response")
    input_text = F.replace(
        before_marker(response, chat.THINK_START), F.lit(chat.AUGMENTED_LABEL)
    )
    answer = F.concat(
        F.lit(chat.THINK_START), between_markers(response, chat.THINK_START)
    )
    return replies.withColumns(
        {"input": F.when(skip_reason().isNull(), strip(input_text)), "answer": answer}
    )


def judge_replies(replies: DataFrame) -> DataFrame:
    """Add `input`, `answer`, the parsed `signals`, and `outcome` (`kept` or a rejection reason)."""
    validation_error = F.when(F.col("input") == "", "empty_text").when(
        F.isnull("signals"), "invalid_answer"
    )
    return with_signals(with_input_and_answer(replies), "answer").withColumn(
        "outcome", F.coalesce(skip_reason(), validation_error, F.lit("kept"))
    )


def with_rejection_reason(replies: DataFrame, strict: bool) -> DataFrame:
    """Add a rejection `reason` (null if accepted). `strict` also validates the input and answer."""
    if not strict:
        return replies.withColumn("reason", skip_reason())
    reason = F.nullif("outcome", F.lit("kept")).alias("reason")
    return judge_replies(replies).select(*replies.columns, reason)


def training_examples(
    validated: DataFrame, instruction: str = chat.STUDENT_INSTRUCTION
) -> DataFrame:
    """Render each text's first accepted reply (null `reason`) as a chat example in `text`."""
    accepted = validated.filter(F.isnull("reason")).select(
        "text_id", "reply_id", "response"
    )
    first_replies = first_row_per_key(accepted, ["text_id"], ["reply_id"])
    example = chat.render_example("input", "answer", instruction)
    return with_input_and_answer(first_replies).select(
        "text_id", "reply_id", example.alias("text")
    )


def pending_texts(texts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return texts that still lack a reply containing a think tag, with their last failure."""
    attempts = (
        replies.select(
            "text_id", "reply_id", "call_error", skip_reason().alias("reason")
        )
        .groupBy("text_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.bool_or(F.isnull("reason")).alias("done"),
            F.max_by(F.struct("reason", "call_error"), "reply_id").alias("last"),
        )
    )
    return (
        texts.join(attempts, "text_id", "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            "text_id",
            "text",
            F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
            F.coalesce("last.reason", F.lit("not_started")).alias("reason"),
            F.col("last.call_error").alias("last_error"),
        )
    )


def outcome_report(corpus: DataFrame, replies: DataFrame) -> DataFrame:
    """Count replies and texts by split and outcome. Texts without a reply are `not_started`."""
    reply_counts = judge_replies(replies).groupBy("text_id", "outcome").count()
    return (
        corpus.join(reply_counts, "text_id", "left")
        .fillna({"outcome": "not_started", "count": 0})
        .groupBy("split_name", "outcome")
        .agg(F.sum("count").alias("n_replies"), F.count("*").alias("n_texts"))
    )


def augmentation_audit(texts: DataFrame, replies: DataFrame) -> DataFrame:
    """Audit each reply by listing the tickers the teacher added and those it left unrated."""
    original_tickers = distinct_cashtags("text").alias("named")
    augmented_tickers = distinct_cashtags("input")
    rated_tickers = F.transform(
        "signals", lambda signal: JsonMember(signal, "ticker").as_string()
    )
    validated = judge_replies(replies).join(
        texts.select("text_id", original_tickers), "text_id"
    )
    return validated.select(
        "text_id",
        "outcome",
        F.col("input").alias("augmented_text"),
        "answer",
        F.array_size("named").alias("n_companies"),
        F.array_join(F.array_except(augmented_tickers, "named"), ",").alias(
            "added_tickers"
        ),
        F.array_join(F.array_except(augmented_tickers, rated_tickers), ",").alias(
            "unrated_tickers"
        ),
        "call_error",
    )


def with_teacher_target(corpus: DataFrame, replies: DataFrame) -> DataFrame:
    """Return non-null texts with `target`, the earliest valid first-company score in a reply."""
    answers = replies.withColumn(
        "answer", strip(after_marker("response", chat.THINK_END))
    )
    is_signal_list = starts_with_brackets("answer", "[{") & is_json("answer")
    first_signal = F.when(is_signal_list, F.get_json_object("answer", "$[0]"))
    targets = (
        with_json_object(answers, "first", first_signal, ["sentiment"])
        .withColumn("target", JsonMember("first", "sentiment").as_number())
        .filter(F.col("target").between(-1, 1))
        .groupBy("text_id")
        .agg(F.min_by("target", "reply_id").alias("target"))
    )
    texts = corpus.filter(F.col("text").isNotNull()).select(
        "text_id", "split_name", "text"
    )
    return texts.join(targets, "text_id", "left")
