"""The Porter stemmer, as published in "An algorithm for suffix stripping" (1980).

Spark has no built-in stemmer. This one is called once per distinct word in each task.
"""

# Suffix -> replacement rules from the paper. Step 4 only removes suffixes.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def stem(word: str) -> str:
    """Stem a word of three or more letters a-z. Any other word is returned unchanged."""
    if len(word) < 3 or not (word.isascii() and word.isalpha() and word.islower()):
        return word
    word = _strip_participle(_strip_plural(word))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, STEP_2, least_measure=1)
    word = _replace_suffix(word, STEP_3, least_measure=1)
    word = _replace_suffix(word, STEP_4, least_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _consonant_vowel_pattern(word: str) -> str:
    """Map consonants to ``c`` and vowels to ``v``; ``y`` counts as a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    if (
        _consonant_vowel_pattern(base).endswith("cc")
        and base[-1] == base[-2]
        and base[-1] not in "lsz"
    ):
        return base[:-1]
    return base


def _replace_suffix(word: str, rules: dict[str, str], least_measure: int) -> str:
    """Apply the rule for the longest matching suffix, unless the remaining stem is too short."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < least_measure
        or (suffix == "ion" and base[-1] not in "st")
    ):
        return word
    return base + rules[suffix]
