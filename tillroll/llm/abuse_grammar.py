"""A weighted pattern grammar for detecting abusive clauses.

A lexicon maps each word to a class and a weight. Five composed finite-state transducers then process a clause's word
classes: they detect insults and threats, upweight those targeting the reader, and downweight those that are negated or
in reported speech. A clause's score is the sum of its match weights.
"""

import re
import unicodedata
from collections.abc import Mapping
from functools import reduce

import ahocorasick

from tillroll.llm.transducers import Transducer

# Built-in English lexicon by word class. Offensive words in other languages are learned from labelled documents.
WORD_CLASSES = {
    "rude": """arsehole asshole assholes bastard bastards bitch bitches cretin cretins dickhead dimwit dumbass halfwit
        idiot idiotic idiots imbecile imbeciles jackass loser losers lowlife moron moronic morons nitwit pathetic scum
        scumbag scumbags shithead stupid twat wanker worthless""",
    "intensifier": "absolute bloody complete damn filthy fucking goddamn total utter",
    "harm": "choke fuck hurt kill lynch murder punch rape screw shoot slap stab strangle torture",
    "speaker": "i i'm i've we we're",
    "pledge": "i'd i'll we'll",
    "intent": "going gonna shall wanna want will would",
    "command": "go please",
    "wish": "deserve deserves hope ought should wish",
    "doom": "burn die perish rot suffer",
    "target": "u ya you you're youre yourself yourselves",
    "negator": "ain't aren't can't cannot didn't doesn't don't isn't never no nobody nor not wasn't won't wouldn't",
    "belief": "believe think",
    "affirmer": "doubt only wonder",
    "report": "accused according alleged called claimed claims quoted reported said says shouted told wrote yelled",
    "filler": "a all am an are be is just really so such to very were",
    "conjunction": "and",
    "pause": ", : but",
    "quote": '" “ ” „ « »',
}
MATCH_TYPES = ("insult", "threat", "curse")
ALPHABET = ("word", "forecast", *WORD_CLASSES, *MATCH_TYPES)
# Multipliers applied to a match's weight.
INTENSIFIED = 1.25
AIMED = 3.0
MENACING = 4.0
FORECAST = 0.1
DENIED = 0.05
REPORTED = 0.1
NEGATION_WINDOW = 2

CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
TOKEN_PATTERN = re.compile(WORD_PATTERN.pattern + '|[,:"“”„«»]')
# Soft hyphens and zero-width characters, which let a word evade matching without changing how it renders.
INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200d\u2060\ufeff]")
# Lexicon entries match as prefixes, unless they end with this marker, which requires a whole-word match.
WORD_END = " "
STEM_LENGTHS = range(3, 11)


def normalise_text(text: str) -> str:
    return (
        unicodedata.normalize("NFKC", INVISIBLE_CHAR_PATTERN.sub("", text))
        .lower()
        .replace("’", "'")
    )


def get_candidate_entries(word: str) -> list[str]:
    """Return the lexicon entries that could match a word, most specific first."""
    return [
        word + WORD_END,
        *(word[:length] for length in reversed(STEM_LENGTHS) if length <= len(word)),
    ]


def _insult_transition(intensified: bool, symbol: str) -> tuple[bool, str, float]:
    """Tag offensive words as insults, upweighting those that follow an intensifier or another offensive word."""
    if symbol == "rude":
        return True, "insult", INTENSIFIED if intensified else 1.0
    return (True, "filler", 1.0) if symbol == "intensifier" else (False, symbol, 1.0)


def _threat_transition(mood: str | None, symbol: str) -> tuple[str | None, str, float]:
    """Tag ``harm`` words in a pledge, command or wish as threats, and ``doom`` words in a wish as curses.

    Only first-person intent is a pledge; any other intent is a forecast. A pledge carries over to a verb after "and".
    """
    fallback_mood = "waiting" if mood in ("pledge", "waiting") else None
    if symbol in ("speaker", "pledge"):
        return symbol, "speaker", 1.0
    if symbol in ("command", "wish"):
        return symbol, "filler", 1.0
    if symbol == "intent":
        return (
            "forecast" if mood in (None, "waiting", "forecast") else "pledge",
            "filler",
            1.0,
        )
    if symbol == "conjunction":
        return "pledge" if fallback_mood else None, "word", 1.0
    if symbol == "harm":
        output_by_mood = {
            "pledge": "threat",
            "command": "threat",
            "wish": "threat",
            "forecast": "forecast",
        }
        return fallback_mood, output_by_mood.get(mood, "word"), 1.0
    if symbol == "doom":
        return fallback_mood, "curse" if mood == "wish" else "word", 1.0
    preserves_mood = symbol in ("filler", "negator", "quote") or (mood, symbol) == (
        "wish",
        "target",
    )
    return mood if preserves_mood else fallback_mood, symbol, 1.0


def _target_transition(last: str | None, symbol: str) -> tuple[str | None, str, float]:
    """Upweight insults that follow "you". Match curses only after "you", and threats only before it.

    A negator directly before "you" starts a retort or a question, so it is not treated as negation.
    """
    if symbol == "target" and last in ("threat", "forecast"):
        return symbol, "threat", MENACING * (FORECAST if last == "forecast" else 1.0)
    if symbol == "target":
        return symbol, "affirmer" if last == "negator" else "filler", 1.0
    if symbol in ("threat", "forecast"):
        return symbol, "filler", 1.0
    if symbol == "negator":
        return last or symbol, symbol, 1.0
    if symbol == "insult" and last == "target":
        return last, symbol, AIMED
    if symbol == "curse":
        return (None, symbol, MENACING) if last == "target" else (None, "word", 1.0)
    return last if symbol == "filler" and last != "negator" else None, symbol, 1.0


def _negation_transition(reach: int, symbol: str) -> tuple[int, str, float]:
    """Downweight matches after a negator, up to the second ordinary word or next pause. "No doubt" does not negate."""
    remaining = max(reach - 1, 0)
    next_states = {
        "negator": NEGATION_WINDOW,
        "word": remaining,
        "speaker": remaining,
        "pause": 0,
        "affirmer": 0,
    }
    return (
        next_states.get(symbol, reach),
        symbol,
        DENIED if reach and symbol in MATCH_TYPES else 1.0,
    )


def _reported_speech_transition(
    frame: str | None, symbol: str
) -> tuple[str | None, str, float]:
    """Downweight matches inside quotation marks or after a reporting verb, except a first-person one ("I said")."""
    if symbol == "quote":
        return None if frame == "quote" else "quote", symbol, 1.0
    if symbol == "report":
        return None if frame == "speaker" else frame or "report", symbol, 1.0
    if frame in ("quote", "report"):
        return frame, symbol, REPORTED if symbol in MATCH_TYPES else 1.0
    return symbol if symbol == "speaker" else None, symbol, 1.0


class Grammar:
    """The composed transducer and its lexicon. ``rude_entries`` adds weighted stems and words, or reweights words."""

    def __init__(self, rude_entries: Mapping[str, float] | None = None):
        # Treat a verb at the start of a clause as a command.
        stages = [
            (False, _insult_transition),
            ("command", _threat_transition),
            (None, _target_transition),
            (0, _negation_transition),
            (None, _reported_speech_transition),
        ]
        self.machine = reduce(
            Transducer.then,
            (
                Transducer(initial_state, transition, ALPHABET)
                for initial_state, transition in stages
            ),
        )
        self.lexicon = {
            word + WORD_END: (word_class, 1.0)
            for word_class, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self.lexicon |= {
            entry: ("rude", weight) for entry, weight in (rude_entries or {}).items()
        }
        # Prefilter: every match needs a word from one of these classes, so clauses without one can skip tokenization.
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry, (word_class, _) in self.lexicon.items():
            if word_class in ("rude", "harm", "wish"):
                self.triggers.add_word(entry.rstrip(WORD_END))
        self.triggers.make_automaton()

    def matched_clauses(self, text: str) -> list[tuple[int, int, str, float]]:
        """Return each matching clause's start and end character offsets, highest-weighted match type and score."""
        results = []
        for clause in (
            CLAUSE_PATTERN.finditer(text)
            if self._may_match(normalise_text(text))
            else ()
        ):
            normalised = normalise_text(clause[0])
            if self._may_match(normalised) and (matches := self._matches(normalised)):
                results.append(
                    (
                        *clause.span(),
                        max(matches)[1],
                        sum(weight for weight, _ in matches),
                    )
                )
        return results

    def _may_match(self, normalised: str) -> bool:
        return any(self.triggers.iter(normalised))

    def _matches(self, clause: str) -> list[tuple[float, str]]:
        entries = [self._look_up(token) for token in TOKEN_PATTERN.findall(clause)]
        path = zip(
            self.machine.run(word_class for word_class, _ in entries),
            entries,
            strict=True,
        )
        return [
            (factor * weight, output)
            for (output, factor), (_, weight) in path
            if output in MATCH_TYPES
        ]

    def _look_up(self, token: str) -> tuple[str, float]:
        return next(
            filter(None, map(self.lexicon.get, get_candidate_entries(token))),
            ("word", 1.0),
        )
