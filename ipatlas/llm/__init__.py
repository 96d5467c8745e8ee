"""Preprocessing of documents and conversations for LLM training, from filtering to sharding and manifest generation.

The rest of the library does not depend on this package. See ``README.md`` in this directory for details of each step.
"""

from ipatlas.llm.chat_format import (
    ChatTemplate,
    format_chats,
    read_loss_text,
    read_turns,
)
from ipatlas.llm.conversation_repair import (
    EditCosts,
    repair_conversations,
    repaired_turns,
)
from ipatlas.llm.decontamination import mark_contamination
from ipatlas.llm.language_id import fit_language_model, identify_language
from ipatlas.llm.language_model import score_documents
from ipatlas.llm.line_dedup import drop_shared_lines, line_keep_bitmaps
from ipatlas.llm.manifest import (
    Manifest,
    TreeShape,
    build_manifest,
    fold_proof,
    leaf_digest,
)
from ipatlas.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from ipatlas.llm.near_duplicates import drop_near_duplicates, simhash_components
from ipatlas.llm.quality_classifier import fit_quality_model, score_quality
from ipatlas.llm.quality_rules import Rule, apply_quality_rules
from ipatlas.llm.sharding import assign_shards, write_shards
from ipatlas.llm.substring_dedup import remove_repeated_passages

__all__ = [
    "ChatTemplate",
    "EditCosts",
    "Manifest",
    "Rule",
    "TreeShape",
    "apply_quality_rules",
    "assign_shards",
    "build_manifest",
    "cyclic_weights",
    "drop_near_duplicates",
    "drop_shared_lines",
    "fit_language_model",
    "fit_quality_model",
    "fold_proof",
    "format_chats",
    "identify_language",
    "leaf_digest",
    "line_keep_bitmaps",
    "mark_contamination",
    "mix_sources",
    "named_weights",
    "plan_mix",
    "read_loss_text",
    "read_turns",
    "remove_repeated_passages",
    "repair_conversations",
    "repaired_turns",
    "score_documents",
    "score_quality",
    "simhash_components",
    "write_shards",
]
