"""Reference texts that the licence scanner uses for training and matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Templates for common notices that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "The text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "Published under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family, with the ``names`` used in its notices and ``passages`` from its licence texts."""

    names: Sequence[str]
    passages: Sequence[str] = ()

    def templates(self) -> list[str]:
        return [
            *(
                template.format(name)
                for name in self.names
                for template in GRANT_TEMPLATES
            ),
            *self.passages,
        ]


def _versioned_names(*names: str) -> tuple[str, ...]:
    """Expand ``names`` with common version suffixes. The scanner treats all numbers as equivalent."""
    return tuple(
        name + suffix
        for name in names
        for suffix in ("", " 2.0", " v2", ", version 2", ", Version 2.0")
    )


def _build_gnu_family(abbr: str, full_name: str) -> LicenseFamily:
    return LicenseFamily(
        (
            *_versioned_names(full_name, abbr, f"GNU {abbr}"),
            f"{abbr}v3",
            f"{abbr} license",
            f"{abbr}-3.0-or-later",
        ),
        (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {full_name}"
            " as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
            " any later version.",
            f"You should have received a copy of the {full_name} along with this program.",
        ),
    )


def _build_creative_commons_family(*codes_and_titles: tuple[str, str]) -> LicenseFamily:
    names, urls = [], []
    for code, title in codes_and_titles:
        names += [
            f"CC {code}",
            f"CC {code} 4.0",
            f"CC {code} license",
            f"Creative Commons {title} License",
        ]
        names += [
            f"Creative Commons {title} 4.0",
            f"Creative Commons {title} 4.0 International License",
        ]
        urls.append(f"creativecommons.org/licenses/{code.lower()}/4.0/")
    return LicenseFamily(names, urls)


# Well-known public licences, with their names and short excerpts from their standard notices.
LICENSE_FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "MIT Licence", "MIT-style license", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction.',
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            *_versioned_names("Apache License", "Apache Software License"),
            "Apache-2.0",
            "Apache 2.0 license",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License.",
            "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD 2-Clause License",
            "BSD-style license",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all"
            " copies.",
        ),
    ),
    "MPL": LicenseFamily(
        _versioned_names("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("GPL", "GNU General Public License"),
    "LGPL": _build_gnu_family("LGPL", "GNU Lesser General Public License"),
    "AGPL": _build_gnu_family("AGPL", "GNU Affero General Public License"),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        (
            "CC0",
            "CC0 1.0 Universal",
            "CC0 license",
            "Unlicense",
            "Creative Commons Zero",
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Copyright (c) 2020. All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
}

# Licences outside the families above, used as training examples of unknown licences.
OTHER_LICENSES = (
    "Academic Free License",
    "Artistic License",
    "Boost Software License",
    "Business Source License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "LaTeX Project Public License",
    "Open Database License",
    "Open Government Licence",
    "Python Software Foundation License",
    "SIL Open Font License",
    "Server Side Public License",
    "zlib License",
)

# Sentences that contain licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "They studied physics at MIT and later taught there.",
    "Wir fahren mit dem Zug, und die Kinder kommen mit.",
    "The Apache web server listens on port 80, as it has since version 2.0.",
    "The kernel of this system comes from BSD.",
    "The GNU compiler is available for all of these systems.",
    "You need a valid license to drive, and you may not lend it to any person.",
    "Our neighbour's bar lost its license after repeated complaints.",
    "Anyone who owns a television must pay a licence fee.",
    "The pharmacy is licensed by the state.",
    "The album was released in 2020 under a new name.",
    "The museum is open to the general public free of charge.",
    "All seats in the first row are reserved.",
    "All people have the same rights under the law.",
    "This work is the result of a creative project that was published in the spring.",
    "The source code of this program can be found in the following file.",
    "Send a copy by mail and put me in CC.",
    "The terms of the sum are distributed over a large domain.",
    "Copyright law differs from one country to the next.",
)
