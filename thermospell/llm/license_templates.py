"""Default templates for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the licence ``label``.

    A template with ``key_phrases`` is a *notice*: it allows fuzzy matches, as long as each key phrase appears
    verbatim. A template without them is a *name*, which must match in full.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Common names of four licence families.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Sentences from the notices that the licences' publishers recommend, labelled with SPDX identifiers.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU Affero General Public License", "version 3"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
        ("endorse or promote products",),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    LicenseTemplate("cc-by-4.0", "licensed under CC BY 4.0", ("CC BY 4.0",)),
    LicenseTemplate(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", ("CC BY-NC 4.0",)),
    LicenseTemplate("cc-by-nd-4.0", "licensed under CC BY-ND 4.0", ("CC BY-ND 4.0",)),
    LicenseTemplate("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", ("CC BY-SA 4.0",)),
    LicenseTemplate("cc0-1.0", "marked with CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "appear in all copies"),
    ),
    LicenseTemplate(
        "lgpl-2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License",
        ("GNU Lesser General Public License", "version 2.1"),
    ),
    LicenseTemplate(
        "lgpl-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU Lesser General Public License", "version 3"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
