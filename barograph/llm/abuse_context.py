"""Weight abusive terms by their context to distinguish targeted abuse from quotation or reported speech."""

import re

# Weight multipliers for a match inside quotation marks, near a reporting word, or near a second-person word.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 1.5

_WINDOW_BYTES = 160
_CUE_WORDS = 5

# Words that indicate reported speech or discussion of language, in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term slur insult"
    " sagte schrieb nannte zitat wort begriff"
    " écrit traité citation mot terme insulte"
    " dijo escribió llamó cita palabra término insulto".split()
)

# Second-person words in the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dir dein euch tu toi vous tú eres usted ustedes".split()
)

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s|\n")
# A straight quotation mark is treated as an opening quote before a word and as a closing quote after one.
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'“‘](?!\s)|[„«])(?:[^"'“”’»]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE_PATTERN = re.compile(
    r"""(?:[^"'“‘„«]|(?<=\w)'(?=\w))*?(?:(?<!\s)["'“’](?!\w)|[”»])"""
)


def compute_context_weight(text: bytes, start: int, end: int) -> float:
    """Return the weight multiplier for the match in bytes ``[start, end)``, based on context from the same line."""
    left_context = (
        text[max(start - _WINDOW_BYTES, 0) : start]
        .rpartition(b"\n")[2]
        .decode(errors="ignore")
        .lower()
    )
    right_context = (
        text[end : end + _WINDOW_BYTES]
        .partition(b"\n")[0]
        .decode(errors="ignore")
        .lower()
    )
    context_words = {
        *_WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(left_context)[-1])[
            -_CUE_WORDS:
        ],
        *_WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(right_context)[0])[
            :_CUE_WORDS
        ],
    }
    weight = REPORTED if context_words & _REPORTING_WORDS else 1.0
    if _CLOSE_QUOTE_PATTERN.match(right_context) and _OPEN_QUOTE_PATTERN.search(
        left_context
    ):
        return weight * QUOTED
    return weight * ADDRESSED if context_words & _SECOND_PERSON_WORDS else weight
