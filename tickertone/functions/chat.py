"""Expressions for rendering and parsing chat prompts, chat examples and think blocks."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.text import before_marker, between_markers, strip

STUDENT_INSTRUCTION = "Rate each company."
TEACHER_INSTRUCTION = (
    "Add a competitor if only one company is named, reason in think tags, "
    "then list the signals as JSON."
)

# Special tokens and labels that the models were trained with.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TEXT_START = "<|begin_of_text|>"
INPUT_LABEL = "Input: "
AUGMENTED_LABEL = "[Augmented Text]"
THINK_START = "<think>"
THINK_END = "</think>"
THINK_BLOCK = f"(?s){THINK_START}(.*?){THINK_END}"


@dataclass(frozen=True)
class Dialect:
    """A chat template, defined by its assistant header, end-of-turn marker and turn separator."""

    name: str
    opener: str
    end_marker: str
    separator: str = ""

    def turn(self, role: str, content: str) -> str:
        return (
            self.opener.replace("assistant", role)
            + content
            + self.end_marker
            + self.separator
        )

    def regular_chat(self) -> str:
        """Build a regex capturing the content of exactly one system, user and assistant turn."""
        turns = "".join(
            self.turn(role, "CONTENT") for role in ("system", "user", "assistant")
        )
        content_group = r"((?:[^<]++|<(?!\|))*+)"
        return rf"\A(?:{re.escape(TEXT_START)})?{re.escape(turns).replace('CONTENT', content_group)}\z"

    def prompt(self, example: Column | str) -> Column:
        """Return the example up to and including its first assistant header."""
        return F.concat(before_marker(example, self.opener), F.lit(self.opener))

    def answer(self, example: Column | str) -> Column:
        """Extract the text after the first assistant header, up to the next one if present.

        End markers are removed. Return null if there is no assistant header.
        """
        return F.replace(between_markers(example, self.opener), F.lit(self.end_marker))


CHATML = Dialect("chatml", f"{TURN_START}assistant\n", TURN_END, "\n")
HEADER = Dialect(
    "header", "<|start_header_id|>assistant<|end_header_id|>\n\n", "<|eot_id|>"
)


def render_prompt(text: Column | str, instruction: str = STUDENT_INSTRUCTION) -> Column:
    """Render a prompt with a system turn, the text as user input, and an open assistant turn."""
    prefix = (
        f"{TURN_START}system\n{instruction}{TURN_END}\n{TURN_START}user\n{INPUT_LABEL}"
    )
    return F.concat(F.lit(prefix), text, F.lit(f"{TURN_END}\n{CHATML.opener}"))


def render_bare_prompt(text: Column | str) -> Column:
    """Render a prompt without a system turn, for runtimes that supply their own."""
    return F.concat(
        F.lit(f"{TURN_START}user\n"), text, F.lit(f"{TURN_END}\n{CHATML.opener}")
    )


def render_example(
    text: Column | str, answer: Column | str, instruction: str = STUDENT_INSTRUCTION
) -> Column:
    """Render a training example: the student's serving prompt followed by the target answer."""
    return F.concat(render_prompt(text, instruction), answer, F.lit(f"{TURN_END}\n"))


def to_serving_format(
    example: Column | str, instruction: str = STUDENT_INSTRUCTION
) -> Column:
    """Convert a chat in either dialect to ChatML, with `instruction` as the system prompt.

    Return null unless the chat consists of exactly one system, user and assistant turn.
    """
    replacement = CHATML.turn("user", "$2") + CHATML.turn("assistant", "$3")
    candidates = (
        F.when(
            F.regexp_like(example, F.lit(pattern)),
            F.regexp_replace(example, pattern, replacement),
        )
        for pattern in (CHATML.regular_chat(), HEADER.regular_chat())
    )
    return F.concat(F.lit(CHATML.turn("system", instruction)), F.coalesce(*candidates))


def has_turn_marker(text: Column | str) -> Column:
    """Check for turn markers, which would break the chat structure because text is not escaped."""
    return F.contains(text, F.lit(TURN_START)) | F.contains(text, F.lit(TURN_END))


def build_teacher_messages(text: Column | str, instruction: Column) -> Column:
    """Build the ordered array of system and user messages for a teacher request."""

    def build_message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    user_input = F.concat(F.lit(INPUT_LABEL), text)
    return F.array(
        build_message("system", instruction), build_message("user", user_input)
    )


def has_think_block(completion: Column | str) -> Column:
    """Check whether the first opening think tag is followed by a closing tag."""
    return F.regexp_like(
        completion, F.lit(rf"(?s)\A(?>.*?{THINK_START}).*?{THINK_END}")
    )


def first_thought(completion: Column | str) -> Column:
    """Extract the trimmed body of the first closed think block, or null if there is none."""
    return F.when(
        has_think_block(completion), strip(F.regexp_extract(completion, THINK_BLOCK, 1))
    )


def without_thoughts(completion: Column | str) -> Column:
    """Remove all closed think blocks and trim the remaining text."""
    # The second alternative consumes everything after an unclosed tag in one match. Without it,
    # matching would take quadratic time when a model gets stuck repeating the tag.
    block_or_unclosed = f"(?s){THINK_START}(?:.*?{THINK_END}|(?<=({THINK_START}))(.*))"
    return strip(F.regexp_replace(completion, block_or_unclosed, "$1$2"))
