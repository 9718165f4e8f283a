"""Templates for common licenses: full texts, standard paragraphs, and short notices.

The ``license_texts`` directory contains each full text verbatim, as officially published, named by its SPDX identifier.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from importlib import resources


@dataclass(frozen=True)
class Template:
    """One text variant of a license, named by the license's SPDX identifier if it has one.

    Two word lists distinguish the license from similar ones. A match must align every ``required`` word and contain no
    ``excluded`` word. The first required word should be the one that is rarest in ordinary text.
    """

    license: str
    text: str
    required: str = ""
    excluded: str = ""


# The text after these headings explains how to apply the license and is often omitted from copies.
_APPENDIX = re.compile(
    r"END OF TERMS AND CONDITIONS|ADDENDUM: How to use|(?i:\nExhibit A -)"
)

# The clause that distinguishes AGPL-3.0 from GPL-3.0.
_AFFERO_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other
provision of this License, if you modify the Program, your modified version must prominently offer all users
interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to
receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server
at no charge, through some standard or customary means of facilitating copying of software."""

_BSD_SOURCE_AND_BINARY = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the License"""

_GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {version}"""

_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of this
software must not be misrepresented; you must not claim that you wrote the original software."""

# Pairs of SPDX identifier and the qualifier that precedes "General Public License".
_GNU_LICENSES = (
    ("GPL-1.0", ""),
    ("GPL-2.0", ""),
    ("GPL-3.0", ""),
    ("LGPL-2.0", "Library"),
    ("LGPL-2.0", "Lesser"),
    ("LGPL-2.1", "Lesser"),
    ("LGPL-3.0", "Lesser"),
    ("AGPL-3.0", "Affero"),
)

# Creative Commons conditions beyond attribution, their valid combinations, and the versions in use.
_CC_CONDITIONS = {"NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
_CC_COMBINATIONS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _full_text_templates() -> list[Template]:
    files = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    texts = {
        file.name.removesuffix(".txt"): _APPENDIX.split(file.read_text("utf-8"))[0]
        for file in files
    }
    agpl_text = texts["GPL-3.0"].replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_CLAUSE
    )
    templates = [
        Template(name, text, "License", "remotely" if name == "GPL-3.0" else "")
        for name, text in texts.items()
    ]
    return [*templates, Template("AGPL-3.0", agpl_text, "License remotely")]


def _gnu_templates(spdx_id: str, kind: str) -> list[Template]:
    family, full_version = spdx_id.split("-")
    other_kinds = " ".join(other for _, other in _GNU_LICENSES if other != kind)
    templates = []
    for version in dict.fromkeys([full_version.removesuffix(".0"), full_version]):
        notice = (
            f"licensed under the GNU {kind} General Public License, version {version}"
        )
        header = _GNU_HEADER.format(kind=kind, version=version)
        templates += [
            Template(spdx_id, text, f"GNU {kind} {version}", other_kinds)
            for text in (notice, header)
        ]
        # Require "version" before a bare digit, which could otherwise be the next paragraph's number.
        required = (
            f"{family} {version}" if "." in version else f"{family} version {version}"
        )
        templates.append(
            Template(
                spdx_id, f"under the {family} version {version}", required, other_kinds
            )
        )
    return templates


def _creative_commons_templates(
    conditions: tuple[str, ...], version: str
) -> list[Template]:
    code = "-".join(["BY", *conditions])
    title = "-".join(
        ["Attribution", *(_CC_CONDITIONS[condition] for condition in conditions)]
    )
    excluded = " ".join(
        f"{abbrev} {name}"
        for abbrev, name in _CC_CONDITIONS.items()
        if abbrev not in conditions
    )
    variants = {
        f"CC {code} {version}": f"CC {code}",
        f"Creative Commons {title} {version}": f"Commons {title}",
    }
    return [
        Template(f"CC-{code}-{version}", text, f"{required} {version}", excluded)
        for text, required in variants.items()
    ]


TEMPLATES = (
    Template("MIT", "released under the MIT License", "License MIT"),
    Template("MIT", "licensed under the MIT License", "License MIT"),
    Template("MIT", _MIT_GRANT),
    Template(
        "Apache-2.0", "licensed under the Apache License, Version 2.0", "Apache 2.0"
    ),
    Template("Apache-2.0", "under the Apache 2.0 License", "Apache 2.0 under"),
    Template("Apache-2.0", _APACHE_HEADER, "Apache 2.0"),
    Template("BSD-2-Clause", _BSD_SOURCE_AND_BINARY),
    Template("BSD-2-Clause", "under the BSD 2-Clause License", "BSD 2 Clause"),
    Template(
        "BSD-3-Clause", f"{_BSD_SOURCE_AND_BINARY} {_BSD_NO_ENDORSEMENT}", "endorse"
    ),
    Template("BSD-3-Clause", "under the BSD 3-Clause License", "BSD 3 Clause"),
    Template("ISC", _ISC_GRANT),
    Template("MPL-2.0", _MPL_HEADER, "Mozilla 2.0"),
    Template("MPL-2.0", "under the Mozilla Public License 2.0", "Mozilla 2.0 under"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    Template("Zlib", _ZLIB_GRANT, "misrepresented"),
    Template("CC0-1.0", "dedicated to the public domain under CC0 1.0", "CC0"),
    Template("CC0-1.0", "CC0 1.0", "CC0 1.0"),
    Template("All-Rights-Reserved", "All rights reserved.", "reserved all rights"),
    *(
        Template(
            f"GFDL-{version}", _GFDL_HEADER.format(version=version), f"GNU {version}"
        )
        for version in ("1.2", "1.3")
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _gnu_templates(*gnu_license)
    ),
    *(
        template
        for version in _CC_VERSIONS
        for conditions in _CC_COMBINATIONS
        for template in _creative_commons_templates(conditions, version)
    ),
    *_full_text_templates(),
)
