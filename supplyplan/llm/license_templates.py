"""Text templates for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text template for a licence. Key phrases are marked with ``{braces}``; at least one is required."""

    name: str
    label: str
    text: str


# Minimal mentions that identify a licence. Each is a single key phrase, so it only matches verbatim.
MENTIONS = (
    LicenseTemplate("mit mention", "mit", "{under the MIT license}"),
    LicenseTemplate("apache-2 mention", "apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc mention", "cc-by-nc", "{CC BY-NC}"),
)

# Excerpts from the licence texts and from the standard notices recommended by their publishers.
NOTICES = (
    LicenseTemplate(
        "mit text",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software {without restriction}, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate(
        "apache-2 notice",
        "apache-2",
        "{Licensed under the Apache License}, Version 2.0 (the License); you may not use this file except "
        "{in compliance with the License}. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd conditions",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc text",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee is hereby granted}, provided that the above copyright notice and this permission "
        "notice appear in all copies",
    ),
    *(
        LicenseTemplate(
            f"{label} notice",
            label,
            f"free software: you can redistribute it and/or modify it under the terms of the {{{title}}} "
            f"as published by the Free Software Foundation, either {{version {version}}} of the License",
        )
        for label, title, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
    ),
    LicenseTemplate(
        "gpl-2 mention", "gpl-2", "under the {GNU General Public License, version 2}"
    ),
    LicenseTemplate(
        "gpl-3 mention", "gpl-3", "under the {GNU General Public License, version 3}"
    ),
    LicenseTemplate(
        "mpl-2 notice",
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ),
    LicenseTemplate(
        "epl-2 notice",
        "epl-2",
        "made available under the terms of the {Eclipse Public License} v. {2.0}",
    ),
    LicenseTemplate(
        "bsl-1 notice",
        "bsl-1",
        "Distributed under the {Boost Software License, Version 1.0}",
    ),
    LicenseTemplate(
        "unlicense text",
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    LicenseTemplate("cc0 mention", "cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by mention", "cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by-sa mention", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-nd mention", "cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate(
        "cc-by notice",
        "cc-by",
        "under a {Creative Commons Attribution 4.0} International License",
    ),
    LicenseTemplate(
        "cc-by-sa notice",
        "cc-by-sa",
        "under a {Creative Commons Attribution-ShareAlike}",
    ),
    LicenseTemplate(
        "cc-by-nc notice",
        "cc-by-nc",
        "under a {Creative Commons Attribution-NonCommercial}",
    ),
    LicenseTemplate("reservation", "all-rights-reserved", "{All rights reserved}"),
)

# Short identifiers from the SPDX licence list.
IDENTIFIERS = tuple(
    LicenseTemplate(
        f"{label} identifier", label, f"{{SPDX-License-Identifier: {identifier}}}"
    )
    for label, identifier in (
        ("mit", "MIT"),
        ("apache-2", "Apache-2.0"),
        ("bsd", "BSD"),
        ("isc", "ISC"),
        ("gpl-2", "GPL-2.0"),
        ("gpl-3", "GPL-3.0"),
        ("lgpl-2.1", "LGPL-2.1"),
        ("lgpl-3", "LGPL-3.0"),
        ("agpl-3", "AGPL-3.0"),
        ("mpl-2", "MPL-2.0"),
    )
)

TEMPLATES = MENTIONS + NOTICES + IDENTIFIERS
