"""Notices and texts of common public licences, as their authors publish them.

A licence may have several templates: its text, the notice it asks for, the
short forms that authors write, and its SPDX line. Long licence texts are known
by their titles.
"""

#: Phrases that tell a licence and its version from others. Where a template has one, a notice must have it too.
NAMED_BY: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License", "Version 2"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2",),
    "BSD-3-Clause": ("BSD 3", "Neither the name"),
    "GPL-2.0": ("GNU General", "version 2", "June 1991"),
    "GPL-3.0": ("GNU General", "version 3", "June 2007"),
    "LGPL-2.1": ("GNU Lesser General", "version 2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General", "version 3", "June 2007"),
    "AGPL-3.0": ("GNU Affero General", "version 3", "November 2007"),
    "MPL-2.0": ("Mozilla Public License", "v. 2", "Version 2"),
    "EPL-2.0": ("Eclipse Public License 2", "Eclipse Public License v 2"),
    "CC-BY-4.0": ("CC BY 4", "Attribution 4"),
    "CC-BY-SA-4.0": ("CC BY-SA 4", "Attribution-ShareAlike 4"),
    "CC-BY-NC-4.0": ("CC BY-NC 4", "Attribution-NonCommercial 4"),
    "CC-BY-ND-4.0": ("CC BY-ND 4", "Attribution-NoDerivatives 4"),
    "CC0-1.0": ("CC0 1",),
    "ISC": (),
    "Zlib": (),
    "Unlicense": (),
}
_SPDX = "SPDX-License-Identifier: "
NAMED_BY = {name: (*phrases, _SPDX + name) for name, phrases in NAMED_BY.items()}

_GNU_NOTICE = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
     License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
     any later version."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
     list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
     notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
     with the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
     promote products derived from this software without specific prior written permission."""

TEMPLATES: tuple[tuple[str, str], ...] = (
    *((name, _SPDX + name) for name in NAMED_BY),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", _GNU_NOTICE.format(what="program", kind="General", version="2")),
    ("LGPL-2.1", _GNU_NOTICE.format(what="library", kind="Lesser General", version="2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format(what="library", kind="Lesser General", version="3")),
    ("AGPL-3.0", _GNU_NOTICE.format(what="program", kind="Affero General", version="3")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_NAMES}"),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
     held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
     software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to
     the following restrictions"""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
     publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
     purpose, commercial or non-commercial, and by any means."""),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-2.0", "Licensed under the Eclipse Public License v 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation
     the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
     permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
     notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU_NOTICE.format(what="program", kind="General", version="3")),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
     was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
)
