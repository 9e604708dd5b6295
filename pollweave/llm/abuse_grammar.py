"""A weighted grammar for detecting abusive clauses: a lexicon of token roles and five transducers over those roles."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import cache, cached_property, reduce
from typing import NamedTuple

from pollweave.llm.transducers import Arc, Transducer


class TokenRole(IntEnum):
    WORD = auto()
    INSULT = auto()
    INTENSIFIER = auto()
    HARM = auto()
    INTENT = auto()
    SUBJECT = auto()
    TARGET = auto()
    FRONTED_TARGET = auto()
    GROUP = auto()
    NAME = auto()
    NEGATOR = auto()
    REPORTER = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    SENTENCE_END = auto()
    LINE_END = auto()
    # Output symbols emitted by the transducers.
    ABUSE = auto()
    THREAT = auto()
    MATCH = auto()


# Insult and harm terms, keyed by the probability that they are abusive when directed at a person.
INSULT_WEIGHTS = {
    0.9: """idiot idiots moron morons imbecile cretin dumbass asshole bastard bitch scum scumbag loser losers jerk
            dimwit halfwit arschloch dummkopf trottel abschaum connard connasse crétin abruti imbécile idiota imbécil
            gilipollas pendejo""",
    0.7: "stupid dumb pathetic worthless brainless idiotic moronic vile dumm stupide estúpido estúpida",
    0.4: "trash garbage clown fool pig freak creep disgusting useless ugly filthy müll ordure basura payaso",
}
HARM_WEIGHTS = {
    0.9: "kill murder stab strangle lynch behead töten umbringen tuer matar",
    0.6: "shoot hurt punch beat burn destroy",
}
# Function words and punctuation, keyed by their role in a clause.
FUNCTION_WORDS = {
    TokenRole.INTENSIFIER: "fucking damn bloody total complete utter absolute such",
    TokenRole.INTENT: "will i'll we'll gonna going shall should wanna werde werden vais allons voy vamos",
    TokenRole.SUBJECT: "you're he he's she she's they they're du ihr tu tú eres",
    TokenRole.TARGET: "you your yourself yourselves him her them toi usted",
    TokenRole.FRONTED_TARGET: "dich dir euch te vous",
    TokenRole.GROUP: """everyone everybody anyone anybody someone somebody people men women children kids family wife
                   husband neighbours neighbors immigrants foreigners refugees""",
    TokenRole.NEGATOR: """not no never nobody hardly isn't aren't wasn't weren't ain't don't doesn't won't wouldn't
                     nicht kein keine nie pas jamais nunca""",
    TokenRole.REPORTER: """said says called calls wrote writes shouted yelled told claimed quoted reported testified
                      sagte nannte schrieb disait traité écrit dijo llamó escribió""",
    TokenRole.QUOTE: '" “ ” „ « »',
    TokenRole.CLAUSE_END: ", ; : but aber mais pero",
    TokenRole.SENTENCE_END: ". ! ?",
}

LETTERS_PATTERN = r"[^\W\d_]+"
_TOKEN_PATTERN = re.compile(
    rf"{LETTERS_PATTERN}(?:['’](?:ll|re|s|t)\b)?|[\"“”„«»,;:.!?\n]"
)
_BOUNDARY_ROLES = (TokenRole.CLAUSE_END, TokenRole.SENTENCE_END, TokenRole.LINE_END)
_ATTACK_ROLES = (TokenRole.ABUSE, TokenRole.THREAT)
_TARGET_ROLES = (TokenRole.TARGET, TokenRole.FRONTED_TARGET, TokenRole.GROUP)


def build_word_lookup(groups: Mapping[object, str]) -> dict:
    return {word: value for value, words in groups.items() for word in words.split()}


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers applied to an attack's weight in each context, and scope lengths in tokens."""

    unintensified: float = 0.85
    without_intent: float = 0.5
    negated: float = 0.15
    reported: float = 0.25
    untargeted: float = 0.6
    only_named: float = 0.6
    negation_scope: int = 4
    victim_scope: int = 2


def insult(weights: ContextWeights) -> Transducer:
    """Build a transducer that tags insults as abuse, at full weight after an intensifier or another insult."""

    def transition(intensified: bool, role: TokenRole) -> Arc:
        if role is TokenRole.INSULT:
            return Arc(
                True, TokenRole.ABUSE, 1.0 if intensified else weights.unintensified
            )
        return Arc(role is TokenRole.INTENSIFIER, role)

    return Transducer(False, transition)


def threat(weights: ContextWeights) -> Transducer:
    """Build a transducer that tags harm verbs as threats, at full weight after an intent marker in the same clause."""

    def transition(has_intent: bool, role: TokenRole) -> Arc:
        if role is TokenRole.HARM:
            return Arc(
                has_intent,
                TokenRole.THREAT,
                1.0 if has_intent else weights.without_intent,
            )
        return Arc(
            role is TokenRole.INTENT or (has_intent and role not in _BOUNDARY_ROLES),
            role,
        )

    return Transducer(False, transition)


def negation(weights: ContextWeights) -> Transducer:
    """Build a transducer that down-weights attacks within ``negation_scope`` tokens after a negator in their clause."""

    def transition(scope: int, role: TokenRole) -> Arc:
        if role is TokenRole.NEGATOR:
            return Arc(weights.negation_scope, role)
        weight = weights.negated if scope and role in _ATTACK_ROLES else 1.0
        return Arc(0 if role in _BOUNDARY_ROLES else max(scope - 1, 0), role, weight)

    return Transducer(0, transition)


def reported_speech(weights: ContextWeights) -> Transducer:
    """Build a transducer that down-weights attacks in quoted or reported speech.

    A quotation ends at its closing mark or the end of the line. A reporting verb applies to the rest of its sentence.
    """

    def transition(state: tuple[bool, bool], role: TokenRole) -> Arc:
        quoted, attributed = state
        if role in _ATTACK_ROLES:
            return Arc(state, role, weights.reported if quoted or attributed else 1.0)
        quoted = quoted != (role is TokenRole.QUOTE) and role is not TokenRole.LINE_END
        attributed = role is TokenRole.REPORTER or (
            attributed and role not in (TokenRole.SENTENCE_END, TokenRole.LINE_END)
        )
        return Arc((quoted, attributed), role)

    return Transducer((False, False), transition)


class _ClauseState(NamedTuple):
    """State of the current clause. ``scope`` is the number of tokens left in which a threat's target may appear."""

    addressed: bool = False
    fronted: bool = False
    abusive: bool = False
    scope: int = 0
    threatening: float = 0.0


def target(weights: ContextWeights) -> Transducer:
    """Build a transducer that emits ``MATCH`` at the end of each clause containing an attack.

    Abuse is down-weighted if nobody is addressed. A threat requires a target: a pronoun or group shortly after the
    verb, a name immediately after it, or an object pronoun that precedes the verb, as in some languages.
    """

    def transition(state: _ClauseState, role: TokenRole) -> Arc:
        if role in _BOUNDARY_ROLES:
            weight = max(
                state.threatening,
                state.abusive * (1.0 if state.addressed else weights.untargeted),
            )
            return (
                Arc(_ClauseState(), TokenRole.MATCH, weight)
                if weight
                else Arc(_ClauseState(), role)
            )
        if (role is TokenRole.THREAT and state.fronted) or (
            state.scope and role in _TARGET_ROLES
        ):
            state = state._replace(threatening=1.0)
        elif role is TokenRole.NAME and state.scope == weights.victim_scope:
            state = state._replace(
                threatening=max(state.threatening, weights.only_named)
            )
        next_state = state._replace(
            addressed=state.addressed
            or role in (TokenRole.SUBJECT, TokenRole.TARGET, TokenRole.FRONTED_TARGET),
            fronted=state.fronted or role is TokenRole.FRONTED_TARGET,
            abusive=state.abusive or role is TokenRole.ABUSE,
            scope=(
                weights.victim_scope
                if role is TokenRole.THREAT
                else max(state.scope - 1, 0)
            ),
        )
        return Arc(next_state, role)

    return Transducer(_ClauseState(), cache(transition))


@cache
def composed(weights: ContextWeights) -> list[dict[TokenRole, Arc]]:
    transducers = (
        build(weights) for build in (insult, threat, negation, reported_speech, target)
    )
    return reduce(Transducer.then, transducers).table(TokenRole)


class Clause(NamedTuple):
    score: float
    text: str


@dataclass(frozen=True)
class AbuseGrammar:
    """Scores abusive clauses using weighted lexicons.

    ``insults`` maps lowercase words to weights. It also accepts stems such as ``idiot+``, which match any longer word
    with that prefix.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: build_word_lookup(INSULT_WEIGHTS)
    )
    harms: Mapping[str, float] = field(
        default_factory=lambda: build_word_lookup(HARM_WEIGHTS)
    )
    weights: ContextWeights = ContextWeights()

    @cached_property
    def trigger_pattern(self) -> str:
        """A prefilter regex that matches every lowercased text containing an abusive clause."""
        return "|".join(
            re.escape(term.removesuffix("+")) for term in (*self.insults, *self.harms)
        )

    @cached_property
    def _entries(self) -> dict[str, tuple[TokenRole, float]]:
        neutral = {
            word: (role, 1.0)
            for word, role in (
                build_word_lookup(FUNCTION_WORDS) | {"\n": TokenRole.LINE_END}
            ).items()
        }
        harms = {word: (TokenRole.HARM, weight) for word, weight in self.harms.items()}
        return (
            {term: (TokenRole.INSULT, weight) for term, weight in self.insults.items()}
            | harms
            | neutral
        )

    @cached_property
    def _stem_lengths(self) -> list[int]:
        return sorted(
            {len(term) - 1 for term in self.insults if term.endswith("+")}, reverse=True
        )

    def _entry(self, token: str) -> tuple[TokenRole, float]:
        word = token.lower().replace("’", "'")
        for term in (
            word,
            *(
                f"{word[:length]}+"
                for length in self._stem_lengths
                if length < len(word)
            ),
        ):
            if entry := self._entries.get(term):
                return entry
        return TokenRole.NAME if token.istitle() else TokenRole.WORD, 1.0

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the matching clauses. One attack is enough for a match, so weights are combined with a noisy-OR."""
        transitions = composed(self.weights)
        lookup_token = cache(self._entry)
        state, start, p_harmless = 0, 0, 1.0
        for token in _TOKEN_PATTERN.finditer(text + "\n"):
            role, term_weight = lookup_token(token[0])
            state, output, weight = transitions[state][role]
            if output in _ATTACK_ROLES:
                p_harmless *= 1 - term_weight * weight
            elif role in _BOUNDARY_ROLES:
                if output is TokenRole.MATCH and weight > 0:
                    yield Clause(
                        (1 - p_harmless) * weight, text[start : token.start()].strip()
                    )
                start, p_harmless = token.end(), 1.0


def score_text(clauses: list[Clause]) -> float:
    """Combine clause scores with a rank-discounted noisy-OR.

    The highest-scoring clause has full weight and each later one a third of the previous weight, so that a text is not
    flagged for its length alone.
    """
    ranked = sorted(clauses, reverse=True)
    return 1.0 - math.prod(
        1 - clause.score * (1 / 3) ** rank for rank, clause in enumerate(ranked)
    )
