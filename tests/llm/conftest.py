import os
import sys

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, os.getcwd())
