"""Per-node DOM features for the content extraction model. All features are language-independent."""

import numpy as np

from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.dom import (
    ARTICLE_HINT,
    FURNITURE_HINT,
    TAG_IDS,
    TEXT,
    TOPIC_HINT,
    DomForest,
)
from hazecast.llm.tree_model import Trees

_N_HINTS = 6
_N_RELATIONS = 7
_N_CONTEXTS = 6
_LENGTH_BIN_EDGES = [1, 8, 16, 32, 64, 128, 256, 512, 1024]
_RATIO_BIN_EDGES = [0.001, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999]
_N_LENGTHS = len(_LENGTH_BIN_EDGES) + 1
_N_SHARES = len(_RATIO_BIN_EDGES) + 1

# The cardinality of each categorical property, followed by the features: single properties and feature crosses.
_CARDINALITIES = {
    "tag": TEXT,
    "hints": _N_HINTS,
    "length": _N_LENGTHS,
    "links": _N_SHARES,
    "share": _N_SHARES,
    "setting": _N_CONTEXTS,
    "controls": 2,
    "outline": 3,
    "topic": 3,
    "to_title": _N_RELATIONS,
    "to_lead": _N_RELATIONS,
    "to_body": _N_RELATIONS,
    "lead_blocks": 4,
    "lead_links": _N_SHARES,
    "to_story": _N_RELATIONS,
    "to_article": _N_RELATIONS,
}
_FEATURES = [
    *[(name,) for name in _CARDINALITIES],
    ("hints", "share"),
    ("hints", "to_body"),
    ("hints", "to_title"),
    ("hints", "setting"),
    ("hints", "outline", "links"),
    ("length", "links"),
    ("setting", "to_body"),
    ("setting", "to_story"),
    ("setting", "to_article"),
    ("to_title", "to_body"),
    ("to_lead", "to_body"),
    ("to_lead", "setting"),
    ("to_lead", "lead_blocks"),
    ("to_lead", "lead_links"),
]
_FEATURE_OFFSETS = lengths_to_offsets(
    [2 * np.prod([_CARDINALITIES[name] for name in feature]) for feature in _FEATURES]
)

N_FEATURES = int(_FEATURE_OFFSETS[-1])
N_EDGE_TYPES = _N_HINTS + 1


def _find_top_scoring_nodes(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the first node on its page with the highest positive score, or -1 if there is none."""
    top_nodes = np.lexsort((-scores, forest.pages))[forest.roots]
    return np.where(scores[top_nodes] > 0, top_nodes, -1)[forest.pages]


def _contains_landmark(forest: DomForest, landmark: np.ndarray) -> np.ndarray:
    return (np.arange(len(landmark)) <= landmark) & (landmark < forest.ends)


def _encode_landmark_relation(forest: DomForest, landmark: np.ndarray) -> np.ndarray:
    """Encode each node's relation to the landmark: none, self, ancestor, preceding, child, descendant or following."""
    nodes = np.arange(len(landmark))
    conditions = [
        landmark < 0,
        nodes == landmark,
        _contains_landmark(forest, landmark),
        nodes < landmark,
    ]
    conditions += [forest.parents == landmark, nodes < forest.ends[landmark]]
    return np.select(conditions, range(len(conditions)), len(conditions))


def _compute_node_properties(forest: DomForest) -> dict[str, np.ndarray]:
    nodes = np.arange(len(forest.kinds))
    root = forest.roots[forest.pages]
    element = np.where(forest.is_text, forest.parents, nodes)
    parent = np.where(forest.parents < 0, nodes, forest.parents)
    subtree_chars = forest.below(forest.chars)
    non_link_chars = forest.chars - forest.link_chars
    text_ratio = subtree_chars / np.maximum(subtree_chars[root], 1)
    link_density_bin = np.digitize(
        forest.below(forest.link_chars) / np.maximum(subtree_chars, 1), _RATIO_BIN_EDGES
    )

    def is_tag(*tags: str) -> np.ndarray:
        return np.isin(forest.kinds, [TAG_IDS[tag] for tag in tags])

    # Boilerplate names like "with-sidebar" also appear on wrappers that contain the heading and much of the text.
    is_wrapper = (text_ratio > 0.9999) | (
        (forest.below(is_tag("h1", "main")) > 0) & (text_ratio > 0.3)
    )
    in_boilerplate = forest.above((forest.hints & FURNITURE_HINT > 0) & ~is_wrapper) > 0
    # Inside an article, let the model decide whether an id names a topic or marks boilerplate.
    is_topic = (forest.hints & TOPIC_HINT > 0) & ~is_wrapper
    is_outside_article = forest.above(forest.hints == ARTICLE_HINT) == 0
    in_boilerplate |= forest.above(is_topic & is_outside_article) > 0
    has_heading = np.bincount(parent, is_tag("h2", "h3", "h4"), len(nodes)) > 0
    is_hinted_article = (forest.hints == ARTICLE_HINT) & ~in_boilerplate
    in_hinted_article = forest.above(is_hinted_article) > 0
    weight = non_link_chars * np.where(
        in_boilerplate, 0.001, np.where(in_hinted_article, 4, 1)
    )

    # Landmark nodes: the title; the lead (smallest element containing the title and some text); the body (element with
    # the most text in its own paragraphs); and the story (smallest element containing both title and body).
    heading_rank = 2.0 * is_tag("h1") + is_tag("h2")
    title = _find_top_scoring_nodes(
        forest,
        heading_rank
        * (forest.below(non_link_chars) > 0)
        * (1 + 2 * ~in_boilerplate + 2 * in_hinted_article),
    )
    is_prose = (
        (2 * non_link_chars > forest.chars)
        & ~in_boilerplate
        & (heading_rank[element] == 0)
    )
    lead = _find_top_scoring_nodes(
        forest,
        (_contains_landmark(forest, title) & (forest.below(is_prose) > 0))
        * (forest.depths + 1.0),
    )
    container = np.where(
        is_tag("div", "td", "body", "article", "main")[element],
        element,
        parent[element],
    )
    text_score = np.bincount(container, weight, len(nodes)) + 0.6 * np.bincount(
        parent[container], weight, len(nodes)
    )
    body = _find_top_scoring_nodes(
        forest,
        text_score
        * np.where(
            _contains_landmark(forest, title)
            & (forest.depths >= forest.depths[title] - 2),
            2,
            1,
        ),
    )
    story = _find_top_scoring_nodes(
        forest,
        (_contains_landmark(forest, title) & _contains_landmark(forest, body))
        * (forest.depths + 1.0),
    )
    is_article = is_tag("article") & ~in_boilerplate
    article = _find_top_scoring_nodes(
        forest,
        is_article * forest.below(weight) * (1 + 9 * _contains_landmark(forest, title)),
    )
    return {
        "tag": forest.kinds[element],
        "hints": forest.hints[element],
        "length": np.digitize(subtree_chars, _LENGTH_BIN_EDGES),
        "links": link_density_bin,
        "share": np.digitize(text_ratio, _RATIO_BIN_EDGES),
        "setting": 3 * in_boilerplate
        + in_hinted_article
        + (forest.below(is_hinted_article)[root] > 0),
        "controls": forest.below(forest.controls)[element] > 0,
        "outline": (
            has_heading
            * (1 + (np.bincount(parent, has_heading, len(nodes))[parent] > 1))
        )[element],
        "topic": np.sign(forest.above(is_topic))
        + np.sign(
            forest.above(is_topic & (2 * forest.below(non_link_chars) < subtree_chars))
        ),
        "to_title": _encode_landmark_relation(forest, title),
        "to_lead": _encode_landmark_relation(forest, lead),
        "to_body": _encode_landmark_relation(forest, body),
        "lead_blocks": np.minimum(forest.below(is_prose)[lead], 3) * (lead >= 0),
        "lead_links": link_density_bin[lead] * (lead >= 0),
        "to_story": _encode_landmark_relation(forest, story),
        "to_article": _encode_landmark_relation(forest, article),
    }


def extract_features(forest: DomForest) -> Trees:
    """Convert parsed pages to tree model input. Text blocks and elements use separate feature indices."""
    properties = _compute_node_properties(forest)
    feature_indices = [
        np.ravel_multi_index(
            [forest.is_text, *map(properties.get, feature)],
            [2, *map(_CARDINALITIES.get, feature)],
        )
        for feature in _FEATURES
    ]
    edge_types = np.where(forest.is_text, _N_HINTS, forest.hints)
    return Trees(
        forest.parents,
        forest.depths,
        np.column_stack(feature_indices) + _FEATURE_OFFSETS[:-1],
        edge_types,
    )
