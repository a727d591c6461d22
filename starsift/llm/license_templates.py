"""Standard text of common licenses and rights notices, with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text. Its `essential` phrases, such as a name or version, must appear unchanged in a match."""

    license: str
    text: str
    essential: tuple[str, ...] = ()


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "under the {}, version {}",
    "under the terms of the {}, version {}",
    "under the terms of the {} as published by the Free Software Foundation, either version {}",
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_TEXT_TEMPLATES = (
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    Template("MIT", "under the MIT License"),
    Template("MIT", "MIT License Copyright"),
    Template("MIT", "The MIT License (MIT)"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    Template(
        "Apache-1.1",
        "Apache Software License, Version 1.1",
        ("Apache Software", "Version 1.1"),
    ),
    Template("Apache-2.0", "Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("Apache License, Version 2.0",),
    ),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("CC0-1.0", "CC0 1.0 Universal"),
    *(
        Template(id, notice.format(name, version), (name, f"version {version}"))
        for id, (name, version) in _GNU.items()
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"CC-{terms}-{version}", text, (text,))
        for terms, name in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (f"CC {terms} {version}", f"Creative Commons {name} {version}")
    ),
)
# Creative Commons identifiers are already covered by their text templates.
_SPDX_TAG_IDS = dict.fromkeys(
    template.license
    for template in _TEXT_TEMPLATES
    if not template.license.startswith(("CC-", "LicenseRef-"))
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        Template(id, f"SPDX-License-Identifier: {id}", (f"Identifier: {id}",))
        for id in _SPDX_TAG_IDS
    ),
)
