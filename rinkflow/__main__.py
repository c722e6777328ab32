from rinkflow.cli import main

main()
