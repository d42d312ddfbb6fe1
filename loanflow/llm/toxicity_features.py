"""Dense feature extraction for the toxicity classifier."""

import re
from bisect import bisect_left
from collections.abc import Mapping

import numpy as np

# Seed list of insults and profanity, independent of the training labels.
ABUSE_WORDS = frozenset("""
    asshole bastard bitch crap cunt dickhead dumb dumbass fuck fucker fucking idiot idiots imbecile
    jerk loser losers moron morons scumbag shit slut stupid twat wanker whore
    arschloch dummkopf hurensohn schlampe scheiße trottel vollidiot wichser
    abruti connard connasse crétin enculé imbécile merde salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
    """.split())

# Lexicon terms are whole words and their prefix stems, which generalize to unseen inflections.
STEM_LETTERS = 4
# A term counts towards every tier whose threshold its evidence (0 to 1) exceeds.
TIER_THRESHOLDS = {"weak": 0.0, "likely": 0.5, "strong": 0.75}
PROXIMITY_WINDOW_WORDS = 5

FEATURES = (
    "log_words",
    "top_word_evidence",
    "top_stem_evidence",
    "total_evidence",
    *(f"{tier}_density" for tier in TIER_THRESHOLDS),
    "abuse_density",
    "second_person_density",
    "second_person_closeness",
    "addressed_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_rate",
    "stretched_rate",
)

_LETTERS_ONLY_TABLE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))
_UNICODE_PUNCTUATION_RE = re.compile(
    "[\x80-\xbf\u2000-\u2bff\u3000-\u303f\U0001f000-\U0001faff]"
)

# Obfuscation patterns: leetspeak inside a word, and letters separated by dots or dashes.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*")
_LEETSPEAK_RE = re.compile(r"[013457@$!*](?<=[a-z].)[013457@$!*]?(?=[a-z])")
_SEPARATED_LETTERS_RE = re.compile(r"[.\-_](?<=\b[a-z].)[a-z](?:[.\-_][a-z]){2,}\b")
_REPEATED_LETTERS_RE = re.compile(r"([a-z])\1{2,}+")


def extract_terms(text: str) -> set[str]:
    """Return the distinct words and stems in a text. Stems end in a hyphen."""
    words = set(_normalize_and_tokenize(text)[0])
    return words | {_stem(word) for word in words if len(word) > STEM_LETTERS}


def extract_features(text: str, lexicon: Mapping[str, float]) -> list[float]:
    """Compute `FEATURES` using a term-to-evidence lexicon. All values are 0 for empty text."""
    words, n_obfuscated, n_elongated = _normalize_and_tokenize(text)
    unique_words = set(words)
    word_weight = 1 / max(len(words), 1)
    word_evidence = {word: lexicon[word] for word in unique_words if word in lexicon}
    stem_evidence = {
        word: lexicon[stem]
        for word in unique_words
        if len(word) > STEM_LETTERS and (stem := _stem(word)) in lexicon
    }
    evidence = {
        word: max(word_evidence.get(word, 0.0), stem_evidence.get(word, 0.0))
        for word in {*word_evidence, *stem_evidence, *(unique_words & ABUSE_WORDS)}
    }
    hit_positions = (
        [i for i, word in enumerate(words) if word in evidence] if evidence else []
    )
    pronouns = unique_words & SECOND_PERSON
    pronoun_positions = (
        [i for i, word in enumerate(words) if word in pronouns] if pronouns else []
    )
    distances = (
        [_distance_to_nearest(i, pronoun_positions) for i in hit_positions]
        if pronoun_positions
        else []
    )

    characters = np.frombuffer(text.encode("utf-32-le"), "<U1")
    n_letters = sum(map(len, words))
    n_spaces = text.count(" ") + text.count("\n")
    return [
        np.log1p(len(words)),
        max(word_evidence.values(), default=0.0),
        max(stem_evidence.values(), default=0.0),
        sum(sorted(evidence.values())),
        *(
            sum(evidence[words[i]] > threshold for i in hit_positions) * word_weight
            for threshold in TIER_THRESHOLDS.values()
        ),
        sum(words[i] in ABUSE_WORDS for i in hit_positions) * word_weight,
        len(pronoun_positions) * word_weight,
        1 / max(min(distances), 1) if distances else 0.0,
        sum(distance <= PROXIMITY_WINDOW_WORDS for distance in distances) * word_weight,
        np.count_nonzero(np.strings.isupper(characters)) / max(n_letters, 1),
        (text.count("!") + text.count("?")) * word_weight,
        max(len(text) - n_letters - n_spaces, 0) / max(len(text), 1),
        n_obfuscated * word_weight,
        n_elongated * word_weight,
    ]


def _stem(word: str) -> str:
    return word[:STEM_LETTERS] + "-"


def _normalize_and_tokenize(text: str) -> tuple[list[str], int, int]:
    """Return the lowercased, deobfuscated words and the counts of obfuscations and elongations."""
    text = text.lower()
    text, n_leetspeak = _LEETSPEAK_RE.subn(
        lambda match: match[0].translate(_LEETSPEAK_TABLE), text
    )
    text, n_separated = _SEPARATED_LETTERS_RE.subn(lambda match: match[0][1::2], text)
    if not text.isascii():
        text = _UNICODE_PUNCTUATION_RE.sub(" ", text)
    letters = text.encode().translate(_LETTERS_ONLY_TABLE)
    text, n_elongated = letters.decode(), 0
    if _has_triple_letter(np.frombuffer(letters, np.uint8)):
        text, n_elongated = _REPEATED_LETTERS_RE.subn(r"\1", text)
    return text.split(), n_leetspeak + n_separated, n_elongated


def _has_triple_letter(codes: np.ndarray) -> bool:
    middle = codes[1:-1]
    return bool(
        ((codes[:-2] == middle) & (middle == codes[2:]) & (middle != ord(" "))).any()
    )


def _distance_to_nearest(target: int, positions: list[int]) -> int:
    """Return the distance from ``target`` to the nearest of ``positions`` (sorted ascending)."""
    idx = bisect_left(positions, target)
    return min(
        abs(position - target) for position in positions[max(idx - 1, 0) : idx + 1]
    )
