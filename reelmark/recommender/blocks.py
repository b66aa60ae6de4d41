"""Per-task ALS computation over blocks of users or movies.

A block stores the rating pairs for its own IDs. It receives messages from the other side's blocks, solves
for its factor vectors, and sends each of their tasks only the vectors it needs. The pairs of a hot key (a
heavily rated movie or a bot) are stored with its many partners on the other side, whose tasks send it
partial normal equations instead of vectors.

Block ``b`` is assigned to task ``b % n_tasks``. Messages shared by all of a task's blocks go to its first block.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmark.functions.arrow import matrix_to_list_array
from reelmark.functions.hashing import splitmix64_hash
from reelmark.functions.packing import (
    compress_array,
    decompress_and_concat,
    decompress_array,
    narrowed,
    factorize_ids,
    factorize_ids_by_block,
    run_start_mask,
    unpack_arrays,
)
from reelmark.recommender.least_squares import (
    build_normal_equations,
    equation_width,
    solve_normal_equations,
)
from reelmark.recommender.model import ALSSettings

MAIL_SCHEMA = "block INT, sender BIGINT, subject STRING, ids BINARY, numbers BINARY"
SOLVED_SCHEMA = "entity_id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"

# Number of IDs per batch when building and solving the normal equations.
_IDS_AT_ONCE = 16_384


class Block(NamedTuple):
    """An ALS block: its ``ids``, the ``partners`` whose vectors it needs, its rating pairs and its routing table.

    Partners are sorted by block, then by ID. Their vectors are received in that order, without IDs.
    Pair ``i`` links ``ids[owner[i]]`` and ``partners[partner[i]]``. Pairs are sorted by owner, and ``n_pairs``
    holds the count per owner. ``is_lent`` marks pairs stored here on behalf of a hot partner, which has no copy
    of them. The vector of ``ids[sent[j]]`` is sent to task ``sent_to[j]``.
    """

    ids: np.ndarray
    partners: np.ndarray
    partner_blocks: np.ndarray
    n_pairs: np.ndarray
    partner: np.ndarray
    n_ratings: np.ndarray
    rating_sum: np.ndarray
    is_lent: np.ndarray
    sent: np.ndarray
    sent_to: np.ndarray

    @classmethod
    def of(cls, columns: dict[str, np.ndarray], n_tasks: int | None = None) -> "Block":
        """Index a block's rows and aggregate them by pair. Without ``n_tasks``, each block has its own task.

        A row with zero ratings is a placeholder for a hot key's pairs stored by the task of ``partner_block``.
        ``columns`` is consumed one entry at a time because peak memory usage here limits the block size.
        """
        ids, columns["owner"] = factorize_ids(columns.pop("id"))
        routes = _encode_pair_keys(
            *(
                columns[name][~columns["is_lent"]]
                for name in ("partner_block", "owner")
            ),
            len(ids),
        )
        if n_tasks:
            routes %= n_tasks * len(ids)
        routes.sort()
        sent_to, sent = map(
            narrowed, np.divmod(routes[run_start_mask(routes)], len(ids))
        )
        del routes

        _filter_rows_in_place(columns, columns["n_ratings"] > 0)
        partners, partner_blocks, columns["partner"] = factorize_ids_by_block(
            columns.pop("partner"), columns.pop("partner_block")
        )
        _filter_rows_in_place(
            columns,
            np.argsort(
                _encode_pair_keys(columns["owner"], columns["partner"], len(partners))
            ),
        )
        is_first = run_start_mask(columns["owner"]) | run_start_mask(columns["partner"])
        totals = [
            _sum_runs(columns.pop(name), is_first)
            for name in ("n_ratings", "rating_sum")
        ]
        _filter_rows_in_place(columns, is_first)
        index_arrays = (
            partner_blocks,
            np.bincount(columns.pop("owner"), minlength=len(ids)),
            columns["partner"],
        )
        return cls(
            ids,
            partners,
            *map(narrowed, index_arrays),
            *totals,
            columns["is_lent"],
            sent,
            sent_to,
        )

    @property
    def owner(self) -> np.ndarray:
        """The index into ``ids`` of each pair's owner."""
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.n_pairs)

    @classmethod
    def unpacked(cls, packed: pa.ListScalar) -> "Block":
        """Deserialize a block from its packed arrays."""
        return cls(*unpack_arrays(packed))

    def solve(
        self,
        fixed_factors: np.ndarray,
        messages: pa.Table,
        settings: ALSSettings,
        block_id: int,
    ) -> pa.Table:
        """Return this block's ``entity_id``, ``n_ratings`` and solved ``factors``, holding its partners' fixed."""
        rank = settings.rank
        width = equation_width(settings)
        gramian = _decode_messages(messages, "background", width - rank - 1)[1].sum(
            axis=0
        )
        hot_ids, partial_equations = _decode_messages(
            messages, "equations", width, block_id
        )
        offsets = np.append(0, np.cumsum(self.n_pairs, dtype=np.int64))
        hot_indices = np.searchsorted(self.ids, hot_ids)
        counts = []
        factors = []
        for start in range(0, len(self.ids), _IDS_AT_ONCE):
            batch_offsets = offsets[start : start + _IDS_AT_ONCE + 1]
            equations = build_normal_equations(
                batch_offsets,
                self.partner,
                fixed_factors,
                self.n_ratings,
                self.rating_sum,
                settings,
            )
            in_batch = hot_indices // _IDS_AT_ONCE == start // _IDS_AT_ONCE
            np.add.at(
                equations, hot_indices[in_batch] - start, partial_equations[in_batch]
            )
            counts.append(equations[:, 0].astype(np.int64))
            factors.append(solve_normal_equations(equations, gramian, settings))
        columns = [
            self.ids,
            np.hstack(counts),
            matrix_to_list_array(np.vstack(factors)),
        ]
        return pa.table(columns, names=["entity_id", "n_ratings", "factors"])

    def mail(
        self, vectors: np.ndarray, settings: ALSSettings, sender: int, n_tasks: int
    ) -> pa.Table:
        """Build the messages for the other side from this block's ``vectors``. ``sender`` is this block's ID."""
        return pa.Table.from_batches(
            [
                _build_message(sender, *fields)
                for fields in self._letters(vectors, settings, n_tasks)
            ]
        )

    def _letters(
        self, vectors: np.ndarray, settings: ALSSettings, n_tasks: int
    ) -> Iterator[tuple]:
        """Yield each message's destination, type, IDs and payload, holding only one uncompressed at a time."""
        yield from self._lent_equations(vectors, settings)
        for block, block_slice in _runs(self.sent_to):
            yield block, "vectors", b"", compress_array(
                vectors.take(self.sent[block_slice], axis=0)
            )
        if settings.implicit:
            # Unrated pairs add the same Gramian to every vector's equations (Hu, Koren and Volinsky, 2008).
            transposed = vectors.T.astype(np.float64)
            partial_gramian = compress_array(
                (transposed @ transposed.T)[np.triu_indices(settings.rank)]
            )
            yield from (
                (block, "background", b"", partial_gramian) for block in range(n_tasks)
            )

    def _lent_equations(
        self, vectors: np.ndarray, settings: ALSSettings
    ) -> list[tuple]:
        """Build messages with the IDs and partial normal equations of hot partners whose pairs are stored here."""
        hot_pairs = (
            np.sort(
                self.partner[self.is_lent].astype(np.int64) << 32
                | np.flatnonzero(self.is_lent)
            )
            & 0xFFFFFFFF
        )
        pair_counts = np.bincount(self.partner[hot_pairs])
        hot_indices = np.flatnonzero(pair_counts)
        offsets = np.append(0, np.cumsum(pair_counts[hot_indices]))
        totals = (self.n_ratings[hot_pairs], self.rating_sum[hot_pairs])
        partial_equations = build_normal_equations(
            offsets, self.owner[hot_pairs], vectors, *totals, settings
        )
        return [
            (
                block,
                "equations",
                self.partners[hot_indices[block_slice]].tobytes(),
                compress_array(partial_equations[block_slice]),
            )
            for block, block_slice in _runs(self.partner_blocks[hot_indices])
        ]


def solve_blocks_sequentially(
    stored_blocks: pa.Table,
    messages: pa.Table,
    settings: ALSSettings,
    is_first: bool,
    on_solved: Callable[..., pa.Table],
) -> pa.Table:
    """Solve a task's blocks and concatenate the results of ``on_solved(block_id, block, vectors)``.

    Only one block is unpacked at a time. The first half-iteration needs no vector messages because the
    initial vectors are derived from the IDs.
    """
    packed = dict(zip(stored_blocks["block"].to_pylist(), stored_blocks["packed"]))
    needs_routing = len(packed) > 1 and not is_first
    routing_masks = (
        dict(zip(packed, _build_routing_indices(map(Block.unpacked, packed.values()))))
        if needs_routing
        else {}
    )

    def get_fixed_factors(block_id: int, block: Block) -> np.ndarray:
        if is_first:
            return init_vectors(block.partners, settings)
        vectors = np.empty((len(block.partners), settings.rank), np.float32)
        payloads = {
            messages["sender"][row].as_py(): messages["numbers"][row]
            for row in _find_message_rows(messages, "vectors")
        }
        for sender, sender_slice in _runs(block.partner_blocks):
            received = decompress_array(payloads[sender]).reshape(-1, settings.rank)
            vectors[sender_slice] = (
                received[routing_masks[block_id][sender]] if needs_routing else received
            )
        return vectors

    def process_block(block_id: int) -> pa.Table:
        block = Block.unpacked(packed[block_id])
        return on_solved(
            block_id,
            block,
            block.solve(
                get_fixed_factors(block_id, block), messages, settings, block_id
            ),
        )

    return pa.concat_tables(map(process_block, sorted(packed)))


def combine_partial_equations(messages: pa.Table, settings: ALSSettings) -> pa.Table:
    """Return a task's outgoing rows with its blocks' partial equations summed per hot key (a map-side combine)."""
    rows = _find_message_rows(messages, "equations")
    senders, destinations = (
        {messages[name][row].as_py() for row in rows} for name in ("sender", "block")
    )
    if len(senders) < 2:
        return messages

    def sum_equations(block: int) -> pa.RecordBatch:
        ids, partial_equations = _decode_messages(
            messages, "equations", equation_width(settings), block
        )
        order = np.argsort(ids, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(ids[order]))
        sums = np.add.reduceat(partial_equations[order], run_starts)
        return _build_message(
            min(senders),
            block,
            "equations",
            ids[order[run_starts]].tobytes(),
            compress_array(sums),
        )

    # Use zero-copy slices for the other messages; a filter would copy them.
    passthrough = (
        messages[start + 1 : end]
        for start, end in itertools.pairwise([-1, *sorted(rows), len(messages)])
    )
    combined = pa.Table.from_batches(
        [sum_equations(block) for block in sorted(destinations)]
    )
    return pa.concat_tables(
        [*filter(len, passthrough), combined], promote_options="default"
    )


def init_vectors(ids: np.ndarray, settings: ALSSettings) -> np.ndarray:
    """Initialize factor vectors with values in [-1, 1] that depend only on the ID, dimension and seed."""
    id_hashes = splitmix64_hash(ids)
    vectors = np.empty((len(ids), settings.rank), np.float32)
    for dim, dim_hash in enumerate(
        splitmix64_hash(np.arange(settings.rank) + (settings.seed << 16))
    ):
        vectors[:, dim] = splitmix64_hash(id_hashes + dim_hash).view(np.int64) / 2.0**63
    return vectors


def _encode_pair_keys(major: np.ndarray, minor: np.ndarray, n_minor: int) -> np.ndarray:
    """Encode each ``(major, minor)`` index pair as a single integer key that preserves sort order."""
    keys = np.multiply(major, n_minor, dtype=np.int64)
    keys += minor
    return keys


def _filter_rows_in_place(columns: dict[str, np.ndarray], rows: np.ndarray) -> None:
    for name in columns:
        columns[name] = columns[name][rows]


def _sum_runs(values: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Sum each run of values. Optimized for the common case of single-element runs."""
    totals = values[is_first].astype(np.float64)
    repeat_indices = np.flatnonzero(~is_first)
    np.add.at(
        totals,
        repeat_indices - np.arange(1, len(repeat_indices) + 1),
        values[repeat_indices].astype(np.float64),
    )
    return narrowed(totals)


def _runs(block_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return each distinct value in the sorted ``block_ids`` with the slice it occupies."""
    run_starts = np.flatnonzero(run_start_mask(block_ids))
    return zip(
        block_ids[run_starts].tolist(), map(slice, run_starts, [*run_starts[1:], None])
    )


def _build_routing_indices(blocks: Iterable[Block]) -> list[dict[int, np.ndarray]]:
    """For each of a task's blocks, build a mask per sender selecting the vectors it needs from that message."""
    partners_by_block = [
        {
            sender: block.partners[sender_slice]
            for sender, sender_slice in _runs(block.partner_blocks)
        }
        for block in blocks
    ]
    routing_masks = [{} for _ in partners_by_block]
    for sender in set().union(*partners_by_block):
        receivers = [
            (partners[sender], masks)
            for partners, masks in zip(partners_by_block, routing_masks)
            if sender in partners
        ]
        ids = np.sort(
            np.concatenate([partner_ids for partner_ids, _ in receivers]), kind="stable"
        )
        ids = ids[run_start_mask(ids)]
        for partner_ids, masks in receivers:
            masks[sender] = np.zeros(len(ids), bool)
            masks[sender][np.searchsorted(ids, partner_ids)] = True
    return routing_masks


def _build_message(
    sender: int, block: int, message_type: str, ids: bytes, payload: bytes
) -> pa.RecordBatch:
    columns = [
        pa.array([block], pa.int32()),
        [sender],
        [message_type],
        [ids],
        [payload],
    ]
    return pa.record_batch(
        columns, names=["block", "sender", "subject", "ids", "numbers"]
    )


def _find_message_rows(
    messages: pa.Table, message_type: str, block: int | None = None
) -> list[int]:
    """Return the row indices for one message type, sorted by sender and optionally filtered by destination block."""
    matches_type = messages["subject"].to_numpy() == message_type
    rows = np.flatnonzero(
        matches_type
        if block is None
        else matches_type & (messages["block"].to_numpy() == block)
    )
    return rows[np.argsort(messages["sender"].to_numpy()[rows])].tolist()


def _decode_messages(
    messages: pa.Table, message_type: str, width: int, block: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the IDs and payload rows of the messages selected by :func:`_find_message_rows`."""
    rows = _find_message_rows(messages, message_type, block)
    ids = np.frombuffer(
        b"".join(messages["ids"][row].as_py() for row in rows), np.int64
    )
    return ids, decompress_and_concat(
        [messages["numbers"][row] for row in rows], np.float64
    ).reshape(-1, width)
