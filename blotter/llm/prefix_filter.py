"""Candidate filtering and verification for the Jaccard similarity join, within a single task."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from blotter.llm.arrays import lengths_to_row_indices, concat_ranges, row_sums

_SUFFIX_PARTS = 4


class SimilarPairs(NamedTuple):
    """Index pairs of similar sets, with their intersection sizes."""

    larger: np.ndarray
    smaller: np.ndarray
    overlap: np.ndarray


def prefix_lengths(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and index prefix lengths of each set.

    The probe prefix overlaps every similar set; the index prefix overlaps every similar set of
    equal or greater size.
    """
    probe_lengths = sizes - _ceil_multiply(sizes, threshold) + 1
    index_lengths = sizes - _ceil_multiply(2 * sizes, threshold / (1 + threshold)) + 1
    return np.minimum(probe_lengths, sizes), np.minimum(index_lengths, sizes)


def find_verified_pairs(
    elements: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    sides: np.ndarray,
    threshold: Fraction,
) -> SimilarPairs:
    """Find pairs of sets from different join ``sides`` with Jaccard similarity >= ``threshold``.

    Sets must be sorted by ascending size, each with its elements in ascending order. A set may omit
    leading elements that occur in no other set, but ``sizes`` must still count them.
    """
    vocabulary, elements = np.unique(elements, return_inverse=True)
    lengths, ends = np.diff(offsets), offsets[1:]
    set_ids = lengths_to_row_indices(lengths)
    composite_keys = set_ids * len(vocabulary) + elements
    probe_lengths, index_lengths = (
        np.maximum(n - sizes + lengths, 0) for n in prefix_lengths(sizes, threshold)
    )
    postings = concat_ranges(offsets[:-1], index_lengths)
    postings = postings[np.argsort(elements[postings], kind="stable")]
    posting_offsets = np.searchsorted(
        elements[postings], np.arange(len(vocabulary) + 1)
    )
    first_candidate = np.searchsorted(sizes, _ceil_multiply(sizes, threshold))
    min_overlap_ratio = threshold / (1 + threshold)

    pairs = [np.empty((3, 0), np.int64)]
    in_probe = np.zeros(len(vocabulary), bool)
    for probe_id in range(len(sizes)):
        probe = elements[offsets[probe_id] : ends[probe_id]]
        prefix = probe[: probe_lengths[probe_id]]
        hits = posting_offsets[prefix + 1] - posting_offsets[prefix]
        candidate_pos = postings[concat_ranges(posting_offsets[prefix], hits)]
        probe_pos = lengths_to_row_indices(hits)

        # Length filter: keep only earlier sets that are large enough to reach the threshold.
        prefix_overlap = np.bincount(set_ids[candidate_pos], minlength=len(sizes))
        candidates = np.arange(first_candidate[probe_id], probe_id)
        candidates = candidates[
            (prefix_overlap[candidates] > 0) & (sides[candidates] != sides[probe_id])
        ]
        if not len(candidates):
            continue
        last_match = np.zeros(len(sizes), np.int64)
        np.maximum.at(last_match, set_ids[candidate_pos], np.arange(len(candidate_pos)))
        probe_suffix_start = probe_pos[last_match] + 1
        candidate_suffix_start = candidate_pos[last_match] + 1
        min_suffix_overlap = (
            _ceil_multiply(sizes[probe_id] + sizes, min_overlap_ratio) - prefix_overlap
        )

        # Positional filter: enough elements must follow the last match in both sets.
        max_suffix_overlap = np.minimum(
            len(probe) - probe_suffix_start, ends - candidate_suffix_start
        )
        candidates = candidates[
            max_suffix_overlap[candidates] >= min_suffix_overlap[candidates]
        ]

        # Suffix filter: split both suffixes at the same pivots and sum the per-part overlap bounds.
        pivots = np.linspace(
            len(prefix), len(probe), _SUFFIX_PARTS, endpoint=False, dtype=int
        )
        pivots = pivots[pivots < len(probe)]
        splits = np.searchsorted(
            composite_keys, candidates[:, None] * len(vocabulary) + probe[pivots]
        )
        candidate_parts = np.diff(
            splits,
            prepend=candidate_suffix_start[candidates, None],
            append=ends[candidates, None],
        )
        probe_splits = np.broadcast_to(pivots, splits.shape)
        probe_parts = np.diff(
            probe_splits,
            prepend=probe_suffix_start[candidates, None],
            append=len(probe),
        )
        candidates = candidates[
            np.minimum(probe_parts, candidate_parts).sum(axis=1)
            >= min_suffix_overlap[candidates]
        ]

        suffix_lengths = (ends - candidate_suffix_start)[candidates]
        in_probe[probe] = True
        suffix_overlap = row_sums(
            in_probe[
                elements[
                    concat_ranges(candidate_suffix_start[candidates], suffix_lengths)
                ]
            ],
            suffix_lengths,
        )
        in_probe[probe] = False
        candidate_pairs = np.stack(
            [
                np.full_like(candidates, probe_id),
                candidates,
                prefix_overlap[candidates] + suffix_overlap,
            ]
        )
        pairs.append(
            candidate_pairs[:, suffix_overlap >= min_suffix_overlap[candidates]]
        )
    return SimilarPairs(*np.concatenate(pairs, axis=1))


def _ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)
