import sys

from taplake.cli import main

sys.exit(main())
