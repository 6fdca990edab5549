"""A weighted finite-state grammar for detecting insults and threats.

Each word of a clause is mapped to the symbol of its word class. Five small transducers rewrite the symbols
in sequence, each multiplying in a weight. Their composition is compiled once into a transition table, so a
clause is scored in one pass: its score is the total weight of the insults and threats in the output.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum, auto


class Symbol(IntEnum):
    WORD = 0
    LINK = auto()
    INTENSIFIER = auto()
    ABUSE = auto()
    PERSON = auto()
    INTENT = auto()
    HARM = auto()
    SUFFERING = auto()
    NEGATION = auto()
    REPORT = auto()
    INSULT = auto()
    THREAT = auto()


ATTACKS = (Symbol.INSULT, Symbol.THREAT)

# Lexicon for each class in English, German, French and Spanish. Additional abusive terms are learned from labels.
WORD_CLASSES = {
    Symbol.LINK: "a an the is are am be to all just bist seid ein eine es êtes un une eres sois una",
    Symbol.INTENSIFIER: "so such very really total complete absolute utter damn verdammter völliger sale gros maldito",
    Symbol.ABUSE: "idiot idiots moron morons imbecile scumbag dummkopf vollidiot abruti crétin idiota imbécil",
    Symbol.PERSON: (
        "you you're yourself yourselves she she's he's him her they they're them dich euch tu toi vous tú usted"
    ),
    Symbol.INTENT: "will i'll we'll gonna going should must deserve hope go werde sollst vais devrais voy deberías",
    Symbol.HARM: "kill hurt stab shoot strangle murder töten umbringen tuer matar",
    Symbol.SUFFERING: "die suffer rot sterben verrecken mourir crever morir",
    Symbol.NEGATION: "not never no don't doesn't won't isn't aren't wouldn't nicht nie kein keine pas jamais nunca",
    Symbol.REPORT: "said says wrote called claimed shouted told quoted sagte schrieb nannte dit écrit dijo escribió",
}

INTENSIFIED = 1.25
TARGETED = 2.5
THREATENING = 3.0
NEGATED = 0.1
REPORTED = 0.25

# (next state, output symbol, weight)
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer that emits one output symbol per input symbol."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers, feeding the output of each into the next and multiplying their weights."""

    def transition(states: tuple, symbol: Symbol) -> Arc:
        next_states, product = [], 1.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer.arc(state, symbol)
            next_states.append(state)
            product *= weight
        return tuple(next_states), symbol, product

    return Transducer(tuple(transducer.start for transducer in transducers), transition)


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    """Tag abusive words as insults, with a higher weight after an intensifier or another abusive word."""
    if symbol == Symbol.INTENSIFIER:
        return True, Symbol.LINK, 1.0
    if symbol == Symbol.ABUSE:
        return True, Symbol.INSULT, INTENSIFIED if intensified else 1.0
    return False, symbol, 1.0


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Keep harm and suffering symbols only at the start of a clause (imperative) or within three words of an intent."""
    if symbol == Symbol.INTENT:
        return 3, Symbol.LINK, 1.0
    if symbol in (Symbol.HARM, Symbol.SUFFERING):
        return 0, symbol if reach else Symbol.WORD, 1.0
    return max(reach - 1, 0), symbol, 1.0


def _target_transition(waiting: Symbol | None, symbol: Symbol) -> Arc:
    """Upweight insults that target a person, and tag harm as a threat only when it targets a person."""
    if symbol in (Symbol.LINK, Symbol.NEGATION):
        return waiting, symbol, 1.0
    if symbol == Symbol.INSULT:
        return waiting, symbol, TARGETED if waiting == Symbol.PERSON else 1.0
    if symbol == Symbol.PERSON:
        return (
            (symbol, Symbol.THREAT, THREATENING)
            if waiting == Symbol.HARM
            else (symbol, symbol, 1.0)
        )
    if symbol in (Symbol.HARM, Symbol.SUFFERING):
        return (
            (None, Symbol.THREAT, THREATENING)
            if waiting == Symbol.PERSON
            else (symbol, Symbol.LINK, 1.0)
        )
    return None, symbol, 1.0


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight attacks until the second ordinary word after a negation, as in "I don't think you are ..."."""
    if symbol == Symbol.NEGATION:
        return 2, symbol, 1.0
    if symbol in ATTACKS and reach:
        return reach, symbol, NEGATED
    return max(reach - (symbol == Symbol.WORD), 0), symbol, 1.0


def _reported_speech_transition(reported: bool, symbol: Symbol) -> Arc:
    """Downweight attacks after a reporting verb or an opening quotation mark, as they are not the author's own."""
    return (
        reported or symbol == Symbol.REPORT,
        symbol,
        REPORTED if reported and symbol in ATTACKS else 1.0,
    )


GRAMMAR = compose(
    Transducer(False, _insult_transition),
    Transducer(1, _threat_transition),
    Transducer(None, _target_transition),
    Transducer(0, _negation_transition),
    Transducer(False, _reported_speech_transition),
)


class ClauseScorer:
    """A transducer compiled into a transition table over its reachable states, with start state 0."""

    def __init__(self, transducer: Transducer = GRAMMAR):
        states, self.arcs = [transducer.start], []
        for state in states:
            row = []
            for next_state, output_symbol, weight in (
                transducer.arc(state, symbol) for symbol in Symbol
            ):
                if next_state not in states:
                    states.append(next_state)
                row.append(
                    (
                        states.index(next_state),
                        weight if output_symbol in ATTACKS else 0.0,
                    )
                )
            self.arcs.append(row)

    def score(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum the weights of a clause's attacks, each scaled by the strength of the word that completes it."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, weight = self.arcs[state][symbol]
            total += weight * strength
        return total
