"""Site settings shared by every job: id prefixes, file hosts, heading types and languages."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteConfig:
    """Constants of one catalogue and its public copy.

    The defaults describe the catalogue the bundled tables were taken from; a deployment
    passes its own instance to the jobs.
    """

    # Prefix of the catalogue's own id in 035$a of a published bib / authority, and of $0 links.
    bib_prefix: str = "(DHL)"
    auth_prefix: str = "(DHLAUTH)"
    # Host names whose 856 links are files that export turns into FFT attachments.
    file_hosts: tuple[str, ...] = (
        "docs.archive-a.example.org",
        "files.depot-b.example.net",
        "store.repo-c.example.com",
        "media.vault-d.example.org",
    )
    # Host of the public copy; an 856 on it is a file the public copy already holds.
    target_host: str = "digital.target-lib.example.org"
    # An authority 150 counts as topical only if an 035$a starts with this prefix.
    thesaurus_prefix: str = "http://vocab.thesaurus.example.org/concept/"
    # Authority heading tag -> 980 type.
    heading_types: tuple[tuple[str, str], ...] = (
        ("100", "PERSONAL"),
        ("110", "CORPORATE"),
        ("111", "MEETING"),
        ("130", "UNIFORM"),
        ("150", "TOPICAL"),
        ("151", "GEOGRAPHIC"),
        ("190", "SYMBOL"),
        ("191", "AGENDA"),
    )
    # File languages in attachment order, with the label written to FFT $d.
    languages: tuple[tuple[str, str], ...] = (
        ("AR", "العربية"),
        ("ZH", "中文"),
        ("EN", "English"),
        ("FR", "Français"),
        ("RU", "Русский"),
        ("ES", "Español"),
        ("DE", "Other"),
    )
    # Identifier values that stand for "no symbol".
    placeholder_symbols: tuple[str, ...] = ("", " ", "***")
    # Tags never compared between the catalogue and the public copy.
    skipped_tags: tuple[str, ...] = ("035", "909", "949", "998")
    # Editors whose bulk edits sync leaves alone, and the migration user whose deletions are ignored.
    bulk_edit_prefix: str = "batch_edit"
    migration_user: str = "HZN"
    # Draft titles (245$a, lower-cased) are never created in the public copy.
    draft_title_prefix: str = "work in progress"
    # Zone of the public copy's 005 stamps.
    target_time_zone: str = "America/New_York"
    extra: dict = field(default_factory=dict)

    def prefix_for(self, record_type: str) -> str:
        return self.bib_prefix if record_type == "bib" else self.auth_prefix

    @property
    def language_codes(self) -> list[str]:
        return [code for code, _ in self.languages]


DEFAULT = SiteConfig()
