"""A byte-pair vocabulary as a deterministic automaton over its tokens.

The automaton accepts exactly the token sequences that byte-pair merging
produces.  It starts with one state and an arc per byte.  Each merge (u, v)
inserts a gadget: the new token uv leads from wherever u starts to where v ends,
and the state after u loses its arc v.  All arcs of one token end in one
state, so a state is named by the token before it, and it is stored as what the gadgets
changed: which arc it lost at which merge, and from which token's
state it was copied.

A word has one accepted path.  ``encode`` walks it longest arc first and steps
back from dead ends; ``decode`` emits the bytes that label the arcs.
"""

from __future__ import annotations

from array import array

#: Remembered arcs per automaton; the table is emptied when it is full.
ARC_TABLE = 1 << 18


class MergeAutomaton:
    """``labels`` are the tokens' bytes by id; ``merges`` the merged pairs of ids in order."""

    def __init__(self, labels: list[bytes], merges: list[tuple[int, int]]) -> None:
        self.labels = labels
        self.ids = {label: i for i, label in enumerate(labels) if label}
        self.longest = max(map(len, self.ids), default=0)
        self.born = array("i", [-1]) * len(labels)  # the merge that made a token
        self.first = array("i", [-1]) * len(labels)  # its two parts
        self.last = array("i", [-1]) * len(labels)
        self.lost: dict[tuple[int, int], int] = {}  # when the state after u lost its arc v
        self._arcs: dict[tuple[int, int], bool] = {}
        for time, (u, v) in enumerate(merges):
            self._insert(time, u, v)
        self._never = len(merges)

    def _insert(self, time: int, u: int, v: int) -> None:
        """One merge gadget."""
        token = self.ids.get(self.labels[u] + self.labels[v])
        if token is None or self.born[token] >= 0:
            raise ValueError(f"merge {time} does not make a token of its own")
        self.born[token], self.first[token], self.last[token] = time, u, v
        self.lost[u, v] = time

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that ``state`` is named by.

        The arc of a merged token was drawn at its merge if the state still had the arc
        of its first part then.  The state was copied from that of its last
        part at its own merge and has lost what that one had lost by then.
        """
        lost, born, first, last = self.lost, self.born, self.first, self.last
        until = self._never
        while state >= 0:
            arc, needed = token, self._never
            while arc >= 0:
                time = lost.get((state, arc))
                if time is not None and time < until and time <= needed:
                    return False
                arc, needed = first[arc], born[arc]
            state, until = last[state], born[state]
        return True

    def encode(self, word: bytes) -> list[int]:
        """The ids that byte-pair merging gives for ``word``."""
        get, arcs, longest, n = self.ids.get, self._arcs, self.longest, len(word)
        if len(arcs) > ARC_TABLE:
            arcs.clear()
        path: list[int] = []
        ends = [0]
        dead: set[tuple[int, int]] = set()  # (end, token) from which the word's end isn't reached
        at, size = 0, min(longest, n)
        while at < n:
            while size:
                token = get(word[at : at + size])
                if token is not None and not (dead and (at + size, token) in dead):
                    if not path:
                        break
                    arc = path[-1], token
                    ok = arcs.get(arc)
                    if ok is None:
                        ok = arcs[arc] = self._has_arc(*arc)
                    if ok:
                        break
                size -= 1
            if size:
                path.append(token)
                at += size
                ends.append(at)
                size = min(longest, n - at)
            elif path:
                dead.add((ends.pop(), path.pop()))
                at, size = ends[-1], at - ends[-1] - 1
            else:
                raise ValueError(f"the vocabulary has no tokens for {word!r}")
        return path

    def decode(self, path: list[int]) -> bytes:
        """The labels of the arcs ``path``."""
        return b"".join(map(self.labels.__getitem__, path))
