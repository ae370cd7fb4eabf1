"""Pure-Python reference implementation of a dataset's Merkle tree."""

from collections import defaultdict
from hashlib import sha256

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in FIELDS)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def compute_root_from_proof(node, proof):
    for left, right in proof:
        node = digest(left, node, right)
    return node


def build_tree(nodes, fanout):
    """Return the Merkle root of ``nodes`` and an inclusion proof for each node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [nodes[n : n + fanout] for n in range(0, len(nodes), fanout)]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0] if nodes else None, proofs


def build_manifest_entries(rows, fanout=8):
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""
    by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))
    ):
        by_lang[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    groups = [by_lang[lang] for lang in sorted(by_lang)]
    trees = [build_tree([leaf(row) for row in group], fanout) for group in groups]
    root, subroot_proofs = build_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row, leaf(row), subroot, root, (*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
