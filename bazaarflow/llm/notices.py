"""Wordings of common license notices, by SPDX identifier or the family's name if no version is given."""

from __future__ import annotations

from bazaarflow.llm.license_texts import TEXTS

# How a license is named after "under the".
NAMES = [
    ("MIT", "MIT License"), ("MIT", "MIT/X11 License"), ("MIT", "Expat License"),
    ("ISC", "ISC License"), ("Zlib", "zlib License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSD", "BSD License"), ("BSD", "BSD-style license"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-3-Clause", "New BSD License"), ("BSD-3-Clause", "Modified BSD License"),
    ("BSD-3-Clause", "Revised BSD License"),
    ("Apache", "Apache License"), ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("MPL", "Mozilla Public License"), ("MPL-1.1", "Mozilla Public License, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0"), ("EPL-2.0", "Eclipse Public License, version 2.0"),
    ("Artistic-2.0", "Artistic License, version 2.0"),
]
for _short, _name, _versions in [("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"),
                                 ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")]:
    NAMES += [(_short, f"GNU {_name} Public License"), (_short, f"GNU {_short}")]
    for _version in _versions.split():
        _id = f"{_short}-{float(_version)}"
        for _full in (f"GNU {_name} Public License, version {_version}", f"GNU {_short} version {_version}",
                      f"GNU {_short}v{_version}", f"{_short}v{_version}", f"{_short} version {_version}"):
            NAMES += [(_id, _full), (f"{_id}-or-later", f"{_full} or later"),
                      (f"{_id}-or-later", f"{_full} or any later version")]

CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((name, f"under the {known}") for name, known in NAMES),
    *((name, f"under the terms of the {known}") for name, known in NAMES),
    *((name, known) for name, known in NAMES if len(known.split()) > 2 and known[-1].isdigit()),
    *((name, known) for name, known in NAMES if len(known.split()) > 2 and known.endswith("later")),
]
for _short, _name in CREATIVE_COMMONS:
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kind = "International" if _version == "4.0" else "Unported" if _version == "3.0" else "Generic"
        NOTICES += [(f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
                    (f"CC-{_short}-{_version}", "This work is licensed under a Creative Commons "
                                                f"{_name} {_version} {_kind} License."),
                    (f"CC-{_short}-{_version}", f"under the Creative Commons {_name} {_version} License")]
NOTICES += TEXTS
# A tag's first license; the scan reads on where others follow.
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name, _ in NOTICES
            if name not in ("GPL", "LGPL", "AGPL", "BSD", "Apache", "MPL")]
NOTICES = tuple(dict.fromkeys(NOTICES))

# Words that tell licenses or their variants apart, besides versions.
TELLING = frozenset("""
    mit mit/x11 mit-style expat isc zlib boost bsd bsd-style 2-clause 3-clause 4-clause simplified new modified revised clear
    apache mozilla eclipse artistic gnu gpl lgpl agpl lesser library affero free documentation later
    cc by by-sa by-nc by-nd by-nc-sa by-nc-nd nc sa nd creative commons attribution sharealike share alike
    noncommercial non-commercial noderivatives noderivs attribution-sharealike attribution-noncommercial
    attribution-noderivatives attribution-noncommercial-sharealike attribution-noncommercial-noderivatives
    cc0 substantial endorse advertising appear supporting
""".split())
