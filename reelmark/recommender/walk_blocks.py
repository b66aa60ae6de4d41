"""Per-task random walk steps, each applied to one block of edges and the messages for one cohort of walks.

A message holds one walk's probability mass for the movies shared by a movie block and a user block. Both
blocks store those movies sorted by id, so the message omits the ids.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmark.functions.packing import (
    compress_array,
    decompress_array,
    narrowed,
    factorize_ids,
    factorize_ids_by_block,
    unpack_arrays,
)

MESSAGE_SCHEMA = "block INT, cohort INT, walk INT, sender INT, masses BINARY"
SCORES_SCHEMA = "cohort BIGINT, walk BIGINT, movie_id BIGINT, score DOUBLE"


class Links(NamedTuple):
    """A block's adjacency lists: its node ``ids``, their ``degrees`` and the adjacent nodes (``partners``).

    ``owner`` holds indices into ``ids``, grouped by partner, with ``n_owners`` entries per partner. Partners are
    sorted by ``partner_blocks`` and then by id.
    """

    ids: np.ndarray
    partners: np.ndarray
    degrees: np.ndarray
    partner_blocks: np.ndarray
    n_owners: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, columns: dict[str, np.ndarray]) -> "Links":
        """Build a block from distinct rows of ``id``, ``partner``, ``partner_block`` and the edge count ``n_links``."""
        ids, owner_indices = factorize_ids(columns.pop("id"))
        partners, partner_blocks, partner_indices = factorize_ids_by_block(
            columns.pop("partner"), columns["partner_block"]
        )
        owners_by_partner = (
            np.sort(partner_indices.astype(np.int64) << 32 | owner_indices) & 0xFFFFFFFF
        )
        adjacency_arrays = (
            np.bincount(owner_indices, columns["n_links"]),
            partner_blocks,
            np.bincount(partner_indices),
            owners_by_partner,
        )
        return cls(ids, partners, *map(narrowed, adjacency_arrays))

    @classmethod
    def unpacked(cls, packed: pa.ListScalar) -> "Links":
        """Deserialize a block from its packed arrays."""
        return cls(*unpack_arrays(packed))

    def seen_from_partners(self, block_id: int) -> pa.RecordBatch:
        """Return reverse edges from each partner to this block as a whole, as input rows for :meth:`of`."""
        block_ids = np.full(len(self.partners), block_id)
        columns = [self.partners, block_ids, block_ids, self.n_owners.astype(np.int64)]
        return pa.record_batch(
            columns, names=["id", "partner", "partner_block", "n_links"]
        )


def across_users(
    users: Links, mail: pa.Table, restart: float, at_home: float
) -> pa.Table:
    """Propagate mass from movies to users and back. A row with a ``user_id`` adds ``at_home`` mass to that source user."""
    block_ids, block_offsets = np.unique(users.partner_blocks, return_index=True)
    movies_by_block = dict(
        zip(block_ids.tolist(), map(slice, block_offsets, [*block_offsets[1:], None]))
    )
    user_indices = users.owner.astype(np.intp)
    edge_offsets = np.cumsum(users.n_owners, dtype=np.intp) - users.n_owners

    def emit_messages() -> Iterator[tuple[int, int, np.ndarray]]:
        for walk, mass_per_edge, source_user_ids in _decode_messages(
            mail, movies_by_block, len(users.partners), "user_id"
        ):
            user_mass = np.bincount(
                user_indices, np.repeat(mass_per_edge, users.n_owners)
            )
            user_mass[np.searchsorted(users.ids, source_user_ids)] += at_home
            movie_mass = np.add.reduceat(
                (user_mass * ((1 - restart) / users.degrees))[user_indices],
                edge_offsets,
            )
            yield from (
                (block_id, walk, movie_mass[movie_slice])
                for block_id, movie_slice in movies_by_block.items()
            )

    return _build_reply_table(mail, emit_messages())


def across_movies(movies: Links, mail: pa.Table, restart: float) -> pa.Table:
    """Sum each movie's incoming mass and send its per-edge contribution to the adjacent user blocks."""
    movies_by_block = _movies_by_user_block(movies)

    def emit_messages() -> Iterator[tuple[int, int, np.ndarray]]:
        for walk, movie_mass, _ in _decode_messages(
            mail, movies_by_block, len(movies.ids)
        ):
            mass_per_edge = movie_mass * ((1 - restart) / movies.degrees)
            yield from (
                (block_id, walk, mass_per_edge[movie_indices])
                for block_id, movie_indices in movies_by_block.items()
            )

    return _build_reply_table(mail, emit_messages())


def best_unseen(movies: Links, mail: pa.Table, n: int, decimals: int) -> pa.Table:
    """Return each walk's top ``n`` movies in the block with positive mass. A row with a ``movie_id`` excludes that movie."""
    cohort, results = mail["cohort"][0].as_py(), []
    for walk, scores, seen_ids in _decode_messages(
        mail, _movies_by_user_block(movies), len(movies.ids), "movie_id"
    ):
        unseen_indices = np.flatnonzero((scores > 0) & ~np.isin(movies.ids, seen_ids))
        top_indices = unseen_indices[
            np.argsort(
                -np.floor(scores[unseen_indices] * 10.0**decimals + 0.5), kind="stable"
            )[:n]
        ]
        columns = [
            np.full(len(top_indices), cohort),
            np.full(len(top_indices), walk),
            movies.ids[top_indices],
            scores[top_indices],
        ]
        results.append(pa.table(columns, names=["cohort", "walk", "movie_id", "score"]))
    return pa.concat_tables(results)


def _movies_by_user_block(movies: Links) -> dict[int, np.ndarray]:
    return dict(
        zip(
            movies.partners.tolist(),
            np.split(movies.owner, np.cumsum(movies.n_owners[:-1], dtype=np.intp)),
        )
    )


def _decode_messages(
    mail: pa.Table,
    movies_by_block: dict[int, slice | np.ndarray],
    n_movies: int,
    id_column: str = "",
) -> Iterator[tuple[int, np.ndarray, list[int]]]:
    """Yield each walk, its total mass per movie, and the ``id_column`` values of its rows that have no sender."""
    walks = mail["walk"].to_numpy()
    senders = mail["sender"].to_pylist()
    for walk in np.unique(walks).tolist():
        masses, ids = np.zeros(n_movies), []
        for row in np.flatnonzero(walks == walk).tolist():
            if senders[row] is None:
                ids.append(mail[id_column][row].as_py())
            else:
                masses[movies_by_block[senders[row]]] += decompress_array(
                    mail["masses"][row]
                )
        yield walk, masses, ids


def _build_reply_table(
    mail: pa.Table, outgoing: Iterator[tuple[int, int, np.ndarray]]
) -> pa.Table:
    block_ids, walks, payloads = zip(
        *(
            (block_id, walk, compress_array(masses))
            for block_id, walk, masses in outgoing
        )
    )
    cohorts, senders = (
        pa.repeat(mail[name][0], len(block_ids)) for name in ("cohort", "block")
    )
    columns = [
        pa.array(block_ids, pa.int32()),
        cohorts,
        pa.array(walks, pa.int32()),
        senders,
        pa.array(payloads),
    ]
    return pa.table(columns, names=["block", "cohort", "walk", "sender", "masses"])
