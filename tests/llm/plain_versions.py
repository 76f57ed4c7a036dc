"""Naive reference implementations of spelling groups and Merkle trees."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping


def find_spelling_neighbors(words) -> dict[str, set[str]]:
    """Find each word's neighbors at edit distance 1 by trying every deletion and substitution."""
    neighbors = {word: set() for word in words}
    alphabet = set("".join(neighbors))
    for word in neighbors:
        for i in range(len(word)):
            for candidate in (
                word[:i] + letter + word[i + 1 :] for letter in ("", *alphabet)
            ):
                if candidate != word and candidate in neighbors:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    return neighbors


def compute_spelling_groups(counts: Mapping[str, int]) -> list[tuple]:
    neighbors = find_spelling_neighbors(counts)
    parents = {}
    rows = []
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        if counts[best] >= 2 * counts[word]:
            parents[word] = best
    for word, count in counts.items():
        root, parent = word, parents.get(word)
        while root in parents:
            root = parents[root]
        rows.append(
            (word, parent, root, count, len(neighbors[word]), counts.get(parent))
        )
    return rows


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc: Mapping) -> str:
    fields = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def fold(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = digest(step["left"], node, step["right"])
    return node


def build_manifest(docs: list[dict], fan_out: int = 3) -> list[dict]:
    by_source = defaultdict(list)
    for doc in docs:
        by_source[doc["source"]].append(doc | {"leaf": compute_leaf_hash(doc)})
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = []
    for source_docs in map(by_source.get, sources):
        source_docs.sort(
            key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"], doc["leaf"])
        )
        subtrees.append(
            _build_merkle_tree([doc["leaf"] for doc in source_docs], fan_out)
        )
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        doc | {"subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for doc, proof in zip(by_source[source], proofs)
    ]


def _build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = _build_merkle_tree(
        [digest(*siblings) for siblings in groups], fan_out
    )
    return root, [
        [
            {"left": "".join(siblings[:i]), "right": "".join(siblings[i + 1 :])},
            *parent_proof,
        ]
        for siblings, parent_proof in zip(groups, parent_proofs)
        for i in range(len(siblings))
    ]
