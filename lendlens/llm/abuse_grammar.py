"""A grammar for detecting abusive clauses, built from five transducers over token roles.

The insult and threat transducers rewrite their matches as `HIT`. The other three detect whether the
clause has a target and whether its hits are negated or reported speech. Each adds its tag and
weight at the end of the clause, so the last output symbol is the clause's *pattern*: a set of tags.

The path weight is the clause's prior offence rate, before training on labels; a rate of `r` makes
a text toxic with probability `1 - exp(-r)`.
"""

from enum import IntEnum, auto
from functools import reduce

from lendlens.llm.transducers import Arc, Transducer

type Pattern = frozenset[str]


class TokenRole(IntEnum):
    """The role of a token in a clause. `LEARNED` is an insult learned only from labels."""

    WORD = 0
    INSULT = auto()
    LEARNED = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    HIT = auto()


# Common English words and punctuation for each role, separated by spaces.
ENGLISH_LEXICON = {
    TokenRole.INSULT: "asshole bastard cretin dimwit dumb fool fools idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum scumbag stupid vermin worthless",
    TokenRole.INTENT: "deserve deserves go going gonna hope i'll must shall should want we'll will",
    TokenRole.VIOLENCE: "beat burn die hang hurt kill murder punch shoot stab strangle torture",
    TokenRole.TARGET: "he he's her him she she's them they they're you you're your yourself yourselves",
    TokenRole.NEGATION: "aren't can't didn't doesn't don't isn't neither never no nobody nor not "
    "shouldn't wasn't weren't won't wouldn't",
    TokenRole.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
    TokenRole.QUOTE: '" « » “ ” „',
    TokenRole.PAUSE: ", : although but however yet",
    TokenRole.END: "\n ! . ; ? 。 ！ ？",
}

NEGATION_SCOPE = 5
INTENT_SCOPE = 4


def _insult_transition(found: str | None, symbol: TokenRole) -> Arc:
    """Track whether the clause contains an insult, and emit a pattern when it ends."""
    if symbol is TokenRole.END:
        return Arc(None, frozenset([found] if found else []))
    if symbol is TokenRole.LEARNED:
        return Arc("learned insult", TokenRole.HIT)
    if symbol is TokenRole.INSULT:
        return Arc(found or "insult", TokenRole.HIT)
    return Arc(found, symbol)


def _threat_transition(state: tuple[int, bool], symbol: TokenRole | Pattern) -> Arc:
    """Match a violent verb shortly after an intent cue. A clause with no hits has weight 0."""
    scope, found = state
    if isinstance(symbol, frozenset):
        if found:
            return Arc((0, False), symbol | {"threat"}, 3.0)
        return Arc((0, False), symbol, 2.0 if symbol else 0.0)
    if symbol is TokenRole.VIOLENCE and scope:
        return Arc((0, True), TokenRole.HIT)
    return Arc(
        (_update_cue_scope(scope, symbol, TokenRole.INTENT, INTENT_SCOPE), found),
        symbol,
    )


def _target_transition(found: bool, symbol: TokenRole | Pattern) -> Arc:
    """Down-weight a clause that targets no one, as in "a stupid mistake"."""
    if isinstance(symbol, frozenset):
        return Arc(False, symbol | {"aimed"}) if found else Arc(False, symbol, 0.2)
    return Arc(found or symbol is TokenRole.TARGET, symbol)


def _negation_transition(state: tuple[int, bool], symbol: TokenRole | Pattern) -> Arc:
    """Down-weight a clause in which every hit is within the scope of a negation."""
    scope, affirmed = state
    if isinstance(symbol, frozenset):
        return (
            Arc((0, False), symbol)
            if affirmed
            else Arc((0, False), symbol | {"negated"}, 0.05)
        )
    affirmed |= symbol is TokenRole.HIT and not scope
    return Arc(
        (
            _update_cue_scope(scope, symbol, TokenRole.NEGATION, NEGATION_SCOPE),
            affirmed,
        ),
        symbol,
    )


def _reported_speech_transition(voice: str, symbol: TokenRole | Pattern) -> Arc:
    """Down-weight a clause in which every hit is quoted or follows a reporting verb."""
    if isinstance(symbol, frozenset):
        return (
            Arc("own", symbol)
            if voice == "meant"
            else Arc("own", symbol | {"reported"}, 0.1)
        )
    transitions = {
        ("own", TokenRole.HIT): "meant",
        ("own", TokenRole.REPORT): "reported",
        ("own", TokenRole.QUOTE): "quoted",
        ("reported", TokenRole.QUOTE): "quoted",
        ("quoted", TokenRole.QUOTE): "own",
    }
    return Arc(transitions.get((voice, symbol), voice), symbol)


def _update_cue_scope(
    scope: int, symbol: TokenRole, cue_role: TokenRole, max_scope: int
) -> int:
    """Return the number of tokens left in a cue's scope. `PAUSE` ends the scope."""
    if symbol is cue_role:
        return max_scope
    return 0 if symbol is TokenRole.PAUSE else max(scope - 1, 0)


def build_clause_transducer() -> Transducer:
    """Compose the five transducers. The result resets to its start state after `END`."""
    stages = (
        Transducer(None, _insult_transition),
        Transducer((0, False), _threat_transition),
        Transducer(False, _target_transition),
        Transducer((0, False), _negation_transition),
        Transducer("own", _reported_speech_transition),
    )
    return reduce(Transducer.compose, stages)
