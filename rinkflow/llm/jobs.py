"""Registry of corpus jobs by name. Each takes `(spark, data_dir, ...)` and returns a DataFrame."""

from rinkflow.llm.captures import archive_pages
from rinkflow.llm.conversations import conversation_report, repaired_conversations
from rinkflow.llm.decontamination import contamination_report
from rinkflow.llm.language import document_languages
from rinkflow.llm.licenses import license_report
from rinkflow.llm.line_dedup import common_lines_report
from rinkflow.llm.manifest import (
    amend_manifest,
    compare_documents,
    verify_documents,
    write_manifest,
)
from rinkflow.llm.near_duplicates import near_duplicate_report
from rinkflow.llm.packing import packing_plan
from rinkflow.llm.quality import quality_report
from rinkflow.llm.sharding import shard_assignments
from rinkflow.llm.substring_dedup import repeated_words_report
from rinkflow.llm.suffix_dedup import repeated_bytes_report

JOBS = {
    job.__name__: job
    for job in (
        archive_pages,
        document_languages,
        quality_report,
        license_report,
        near_duplicate_report,
        common_lines_report,
        repeated_words_report,
        repeated_bytes_report,
        contamination_report,
        conversation_report,
        repaired_conversations,
        packing_plan,
        shard_assignments,
        write_manifest,
        amend_manifest,
        verify_documents,
        compare_documents,
    )
}
