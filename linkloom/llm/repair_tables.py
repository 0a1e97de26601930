"""Minimum-cost edit scripts that make conversation roles alternate, by the Four-Russians method.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
For each state of that grammar, a cost vector holds the minimum cost of repairing the remaining
turns. After subtracting each vector's minimum, only a few dozen distinct vectors are possible. The
effect of every block of ``BLOCK_SIZE`` turns on every vector is therefore precomputed, so each
block takes a single lookup (Masek and Paterson, JCSS 1980).

A backward pass propagates cost vectors from the last turn to the first and expands each block from
the vector at its end. A forward pass then selects the edits. Each choice sees the exact remaining
cost, so breaking ties alphabetically yields the lexicographically smallest optimal script.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cache
from itertools import product

import numpy as np

from linkloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 4

# A turn is encoded as its role (plus TRUNCATED if it is truncated), or as UNUSABLE.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED, UNUSABLE = 4, 8
_PADDING, _SYMBOLS = 9, 10

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_ROLE_TRANSITIONS = {
    (START, SYSTEM): _AFTER_SYSTEM,
    (START, USER): _AFTER_USER,
    (_AFTER_SYSTEM, USER): _AFTER_USER,
    (_AFTER_USER, ASSISTANT): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, USER): _AFTER_USER,
}
# Indexed by state: the next state after an inserted or reassigned turn, and the number of turns
# needed to complete the conversation.
_STATE_AFTER_EXPECTED_TURN = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_TURN_COUNTS = np.array([0, 2, 1, 0])

# Id of the cost vector at the end of a conversation.
FINAL_VECTOR = 0
_MAX_COST = 12
_MAX_INSERTS = 2


@dataclass(frozen=True)
class EditCosts:
    """Edit costs, limited to integers from 1 to 12 to bound the size of the lookup tables.

    Keeping a turn is free. ``truncated`` is a penalty for each truncated turn that is not deleted.
    """

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        for name, cost in asdict(self).items():
            if cost not in range(1, _MAX_COST + 1):
                raise ValueError(
                    f"{name} must be a whole number from 1 to {_MAX_COST}, got {cost}"
                )


class BlockTables:
    """Lookup tables for a set of edit costs, with operations vectorized over runs of symbols.

    Runs are passed as a flat symbol array plus offsets. Cost vectors are referenced by id, which
    is their index in ``vectors``.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.vectors = [tuple(costs.insert * _MISSING_TURN_COUNTS)]
        vector_ids = {self.vectors[0]: FINAL_VECTOR}
        prev_vector_ids = []
        moves = []
        # Breadth-first search: the list grows during iteration until no new vector is reachable.
        for vector, symbol in ((v, s) for v in self.vectors for s in range(_SYMBOLS)):
            best_moves = [min(self._moves(state, symbol, vector)) for state in _STATES]
            normalized = tuple(total - min(best_moves)[0] for total, *_ in best_moves)
            if normalized not in vector_ids:
                vector_ids[normalized] = len(self.vectors)
                self.vectors.append(normalized)
            prev_vector_ids.append(vector_ids[normalized])
            moves += [move for _, *move in best_moves]

        # Indexed by (vector after the turn, symbol). Move tables also take the state before it.
        self._before_turn = np.reshape(prev_vector_ids, (-1, _SYMBOLS)).astype(np.int16)
        scripts, move_costs, next_states = zip(*moves)
        self._scripts = np.array(scripts, f"S{_MAX_INSERTS + 1}").reshape(
            -1, len(_STATES)
        )
        self._prices = np.reshape(move_costs, self._scripts.shape)
        self._targets = np.reshape(next_states, self._scripts.shape).astype(np.int8)
        # Indexed by (vector after the block, block code). The code has one digit per symbol, and
        # the last turn is the most significant.
        self._before_block = self._before_turn
        for _ in range(BLOCK_SIZE - 1):
            self._before_block = self._before_turn[self._before_block].reshape(
                len(vector_ids), -1
            )

    def first_vectors(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each run's start vector for every possible end vector."""
        blocks, block_offsets = _pad_to_blocks(symbols, offsets)
        vectors = np.tile(
            np.arange(len(self.vectors), dtype=np.int16), (len(offsets) - 1, 1)
        )
        codes = _encode_blocks(blocks)
        for runs, step in _steps(block_offsets):
            code = codes[block_offsets[runs + 1] - 1 - step]
            vectors[runs] = self._before_block[vectors[runs], code[:, None]]
        return vectors

    def last_states(
        self, symbols: np.ndarray, offsets: np.ndarray, end_vectors: np.ndarray
    ) -> np.ndarray:
        """Return each run's end state for every possible start state, given its end vector."""
        move_rows = self._cases(symbols, offsets, end_vectors)
        states = np.tile(np.array(_STATES, np.int16), (len(end_vectors), 1))
        for runs, step in _steps(offsets):
            states[runs] = self._targets[
                move_rows[offsets[runs] + step, None], states[runs]
            ]
        return states

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        end_vectors: np.ndarray,
        first_states: np.ndarray,
        is_last: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the edit opcodes, the expected role at each, and per-run offsets and costs.

        Runs flagged ``is_last`` end with the insertions needed to complete their conversation.
        """
        move_rows = self._cases(symbols, offsets, end_vectors)
        states = first_states.astype(np.int8)
        prev_states = np.empty(len(symbols), np.int8)
        for runs, step in _steps(offsets):
            turns = offsets[runs] + step
            prev_states[turns] = states[runs]
            states[runs] = self._targets[move_rows[turns], states[runs]]
        missing_turns = _MISSING_TURN_COUNTS[states] * is_last
        costs = np.diff(
            lengths_to_offsets(self._prices[move_rows, prev_states])[offsets]
        )

        trailing_inserts = np.array(
            [b"I" * count for count in range(_MAX_INSERTS + 1)]
        )[missing_turns]
        scripts = np.insert(
            self._scripts[move_rows, prev_states], offsets[1:], trailing_inserts
        )
        opcodes = scripts.view(np.uint8).reshape(len(scripts), _MAX_INSERTS + 1)
        # Within a move, each inserted turn flips the expected role.
        expects_reply = (
            np.insert(prev_states, offsets[1:], states)[:, None] == _AFTER_USER
        )
        expected_roles = np.where(
            expects_reply ^ (np.arange(_MAX_INSERTS + 1) % 2 == 1), ASSISTANT, USER
        )
        is_edit = opcodes > 0
        edit_offsets = lengths_to_offsets(is_edit.sum(axis=1))[
            offsets + np.arange(len(offsets))
        ]
        return (
            opcodes[is_edit],
            expected_roles[is_edit],
            edit_offsets,
            costs + self.costs.insert * missing_turns,
        )

    def _cases(
        self, symbols: np.ndarray, offsets: np.ndarray, end_vectors: np.ndarray
    ) -> np.ndarray:
        """Return each turn's row index in the move tables, from its symbol and the next vector."""
        blocks, block_offsets = _pad_to_blocks(symbols, offsets)
        next_vectors = np.empty(blocks.shape, np.intp)
        vectors = end_vectors.copy()
        codes = _encode_blocks(blocks)
        for runs, step in _steps(block_offsets):
            block = block_offsets[runs + 1] - 1 - step
            next_vectors[block, -1] = vectors[runs]
            vectors[runs] = self._before_block[vectors[runs], codes[block]]
        for pos in range(BLOCK_SIZE - 1, 0, -1):
            next_vectors[:, pos - 1] = self._before_turn[
                next_vectors[:, pos], blocks[:, pos]
            ]
        return (next_vectors * _SYMBOLS + blocks)[blocks != _PADDING]

    def _moves(
        self, state: int, symbol: int, remaining_costs: tuple
    ) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(total cost, script, move cost, next state)`` for each way to consume a turn."""
        if symbol == _PADDING:
            yield remaining_costs[state], "", 0, state
            return
        truncation_penalty = self.costs.truncated * (symbol >= TRUNCATED)
        states_after_inserts = [state]
        for _ in range(_MAX_INSERTS):
            states_after_inserts.append(
                _STATE_AFTER_EXPECTED_TURN[states_after_inserts[-1]]
            )
        for (n_inserts, current_state), edit in product(
            enumerate(states_after_inserts), "DKR"
        ):
            cost, next_state = {
                "D": (self.costs.delete, current_state),
                "K": (
                    truncation_penalty,
                    _ROLE_TRANSITIONS.get((current_state, symbol % TRUNCATED)),
                ),
                "R": (
                    truncation_penalty + self.costs.rerole,
                    _STATE_AFTER_EXPECTED_TURN[current_state],
                ),
            }[edit]
            if next_state is not None and (edit == "D" or symbol != UNUSABLE):
                cost += n_inserts * self.costs.insert
                yield cost + remaining_costs[
                    next_state
                ], "I" * n_inserts + edit, cost, next_state


@cache
def block_tables(costs: EditCosts) -> BlockTables:
    """Return the lookup tables for ``costs``, cached per process."""
    return BlockTables(costs)


def _pad_to_blocks(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each run to whole blocks. Return the blocks, one per row, and each run's row offset."""
    lengths = np.diff(offsets)
    block_offsets = lengths_to_offsets(-(-lengths // BLOCK_SIZE))
    padded = np.full(block_offsets[-1] * BLOCK_SIZE, _PADDING)
    padded[concat_ranges(block_offsets[:-1] * BLOCK_SIZE, lengths)] = symbols
    return padded.reshape(-1, BLOCK_SIZE), block_offsets


def _encode_blocks(blocks: np.ndarray) -> np.ndarray:
    return blocks @ _SYMBOLS ** np.arange(BLOCK_SIZE)


def _steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(indices of runs longer than step, step)`` for each step, starting at 0."""
    lengths = np.diff(offsets)
    runs = np.arange(len(offsets) - 1)
    for step in range(lengths.max(initial=0)):
        runs = runs[lengths[runs] > step]
        yield runs, step
