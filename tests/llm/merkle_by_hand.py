"""Pure-Python reference implementation of Merkle trees, built level by level."""

from hashlib import sha256
from itertools import groupby


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def hash_leaf(doc: dict) -> str:
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the root hash and the inclusion proof of each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for position, proof in zip(positions, proofs):
            siblings, offset = sibling_groups[position // fanout], position % fanout
            proof.append(
                {
                    "before": "".join(siblings[:offset]),
                    "after": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, positions = [digest("".join(siblings)) for siblings in sibling_groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def build_manifest(docs: list[dict], fanout: int = 16) -> list[dict]:
    """Return the documents in manifest order, each with its position, leaf hash, subroot, root and inclusion proof."""

    def sort_key(doc: dict) -> tuple:
        source, doc_id = doc["source"], doc["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            doc["leaf"],
        )

    docs = sorted((doc | {"leaf": hash_leaf(doc)} for doc in docs), key=sort_key)
    source_groups = [
        list(source_docs)
        for _, source_docs in groupby(docs, key=lambda doc: doc["source"])
    ]
    subtrees = [
        build_merkle_tree([doc["leaf"] for doc in source_docs], fanout)
        for source_docs in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        doc
        | {
            "position": position,
            "subroot": subroot,
            "root": root,
            "proof": proofs[position] + subroot_proof,
        }
        for source_docs, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for position, doc in enumerate(source_docs)
    ]


def compute_root_from_proof(leaf: str, proof: list[dict]) -> str:
    for step in proof:
        leaf = digest(step["before"] + leaf + step["after"])
    return leaf
